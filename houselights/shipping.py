"""Distribute this package to the Python workers."""

from __future__ import annotations

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from houselights.scratch import new_scratch_folder
from houselights.sources.files import Folder


@cache
def ship_package(spark: SparkSession) -> None:
    """Zip the package to shared storage and add it to the workers' Python path, so it need not be installed there."""
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    folder = Folder(spark, new_scratch_folder(spark, package_dir.name))
    archive_name = f"{Path(folder.uri()).name}.zip"
    folder.write(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/{archive_name}")
