import csv
import gzip
from dataclasses import replace
from pathlib import Path

import pytest

from houselights.cli import main
from houselights.days import Days
from houselights.operators.page_flow import ReportScope, page_sources
from houselights.sources.exports import ReportFolder
from houselights.sources.files import format_partition_name
from houselights.sources.literals import literal_table
from tests.support import rows

DAY = 20161024
SCOPE = ReportScope(
    targets=["home||main"], days=Days.of([DAY]), platforms={"9": "android"}, top_n=2
)


def make_page_transitions(page_views):
    base_row = {"stat_date": DAY, "bid": "9", "url": "home||main", "uv": 1}
    return [{**base_row, "ref_url": referrer, "pv": pv} for referrer, pv in page_views]


def read_exported_report(root, label, report):
    """Read an exported report with the standard library CSV reader and return its header and rows."""
    parts = []
    for path in sorted(
        Path(root, f"label={label}", f"report={report}").glob("*.csv.gz")
    ):
        with gzip.open(path, "rt", encoding="utf-8", newline="") as file:
            parts.append(list(csv.reader(file)))
    return parts[0][0], [row for part in parts for row in part[1:]]


def test_top_n_includes_ties_and_groups_remainder_as_other(make_sources):
    edges_df = make_sources(
        page_edge_day=make_page_transitions(zip("abcdef", [9, 7, 7, 2, 1, None]))
    ).table("page_edge_day")
    assert rows(page_sources(edges_df, SCOPE), "ref", "pv", "uv") == [
        ("a", 9, 1),
        ("b", 7, 1),
        ("c", 7, 1),
        ("其他页", 3, 3),
    ]
    assert rows(page_sources(edges_df, replace(SCOPE, top_n=5)), "ref")[-2:] == [
        ("e",),
        ("其他页",),
    ]
    assert rows(page_sources(edges_df, replace(SCOPE, top_n=6)), "ref")[-2:] == [
        ("e",),
        ("f",),
    ]


def test_exports_all_reports_per_target_with_flows_sorted_by_page_views(
    make_sources, tmp_path
):
    sources = make_sources(
        page_edge_day=make_page_transitions((f"p{pv}", pv) for pv in (3, 40, 5, 200, 1))
    )
    date_args = ["--first", str(DAY), "--last", str(DAY)]
    target_args = ["--target=home||main", "--target=空"]
    main(
        [
            "page-report",
            "--sources",
            sources.folder,
            *date_args,
            "--out",
            str(tmp_path),
            *target_args,
        ]
    )

    populated_label = f"{DAY}_{DAY}_home_main"
    empty_label = f"{DAY}_{DAY}_空"
    assert [
        len(list((tmp_path / f"label={label}").iterdir()))
        for label in (populated_label, empty_label)
    ] == [11, 11]
    assert (tmp_path / "video_catalog").is_dir()
    header, flows = read_exported_report(tmp_path, populated_label, "page_sources")
    assert [row[header.index("pv")] for row in flows] == ["200", "40", "5", "3", "1"]
    assert read_exported_report(tmp_path, empty_label, "page_sources") == (header, [])
    assert read_exported_report(tmp_path, empty_label, "totals")[1] == [
        ["空", str(DAY), str(DAY), "0", "0"]
    ]


def test_export_round_trips_special_characters_and_nulls(spark, tmp_path):
    line_breaks = ["two\nlines", "crlf\r\nend", "cr\rend"]
    texts = [
        "a,b",
        'say "hi"',
        *line_breaks,
        " padded ",
        "点播",
        "\\N",
        '\\"',
        '""',
        "#",
        "",
        None,
    ]
    schema = "target string, text string, n int"
    df = literal_table(spark, [("t", text, n) for n, text in enumerate(texts)], schema)
    folder = ReportFolder(spark, str(tmp_path), {"t": "首页/../a*"})
    folder.export("texts", df, ["n"])
    assert rows(folder.read("texts", schema), "target", "text", "n") == rows(df)
    assert [
        row[1] for row in read_exported_report(tmp_path, "首页%2F..%2Fa%2A", "texts")[1]
    ] == [text or "" for text in texts]


def test_format_partition_name_matches_spark_escaping(spark, tmp_path):
    labels = [f"a{chr(code)}" for code in range(1, 128)]
    df = literal_table(spark, [(label, 1) for label in labels], "label string, n int")
    df.write.partitionBy("label").csv(str(tmp_path / "out"))
    partition_names = {
        path.name for path in (tmp_path / "out").iterdir() if path.is_dir()
    }
    assert partition_names == {
        format_partition_name("label", label) for label in labels
    }


def test_reexport_clears_stale_rows_for_empty_target(spark, tmp_path):
    folder = ReportFolder(spark, str(tmp_path), {"a": "a", "b": "b"})
    schema = "target string, n int"
    folder.export("counts", literal_table(spark, [("a", 1), ("b", 1)], schema))
    folder.export("counts", literal_table(spark, [("a", 2)], schema))
    assert rows(folder.read("counts", schema), "target", "n") == [("a", 2)]


def test_report_folder_raises_on_label_collision(spark, tmp_path):
    with pytest.raises(ValueError, match="same label"):
        ReportFolder(
            spark,
            str(tmp_path),
            {target: SCOPE.label(target) for target in ("a||b", "a_b")},
        )
