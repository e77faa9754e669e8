"""Export reports as gzipped CSV with headers, in a spreadsheet-compatible format that preserves arbitrary text."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from houselights.sources.files import Folder, format_partition_name
from houselights.sources.literals import literal_table

# Quotes are escaped by doubling and whitespace is kept. Nulls are written as empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _make_csv_writer(df: DataFrame) -> DataFrameWriter:
    return (
        df.write.format("csv")
        .options(**_CSV_OPTIONS, compression="gzip")
        .mode("overwrite")
    )


@dataclass(frozen=True)
class ReportFolder:
    """An export folder partitioned by target as ``label=<label>/report=<name>``. ``labels`` maps targets to labels."""

    spark: SparkSession
    root: str
    labels: Mapping[str, str]

    def __post_init__(self) -> None:
        if len(set(self.labels.values())) < len(self.labels):
            raise ValueError("two targets have the same label and would share a folder")

    def _partitions(self, report: str) -> list[str]:
        subfolder = format_partition_name("report", report)
        return [
            f"{format_partition_name('label', label)}/{subfolder}"
            for label in self.labels.values()
        ]

    def export_shared(self, name: str, df: DataFrame) -> None:
        """Write a table that is shared by all targets."""
        _make_csv_writer(df).save(f"{self.root}/{name}")

    def export(
        self, report: str, df: DataFrame, sort_cols: Sequence[Column | str] = ()
    ) -> None:
        """Write one report for all targets in a single job. Targets with no rows get a header-only file."""
        folder = Folder(self.spark, self.root)
        old_files = {
            partition: folder.any_file(partition)
            for partition in self._partitions(report)
        }
        target_partitions = [
            (target, label, report) for target, label in self.labels.items()
        ]
        labelled_df = df.join(
            literal_table(
                self.spark,
                target_partitions,
                "target string, label string, report string",
            ),
            "target",
        )
        output_df = (
            labelled_df.orderBy("label", "report", *sort_cols)
            if sort_cols
            else labelled_df.hint("rebalance", "label")
        )
        _make_csv_writer(output_df).option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("label", "report").save(self.root)
        for partition, old_file in old_files.items():
            was_skipped = (
                folder.has(old_file) if old_file else not folder.any_file(partition)
            )
            if was_skipped:
                _make_csv_writer(df.limit(0)).save(f"{self.root}/{partition}")

    def read(self, report: str, schema: str) -> DataFrame:
        """Read an exported report for all targets, including the ``label`` and ``report`` partition columns."""
        paths = [f"{self.root}/{partition}" for partition in self._partitions(report)]
        # Use a null marker that matches no real value, so only unquoted empty fields are read as null.
        reader = self.spark.read.options(
            **_CSV_OPTIONS,
            multiLine=True,
            nullValue=uuid.uuid4().hex,
            basePath=self.root,
        )
        return reader.schema(f"{schema}, label string, report string").csv(paths)
