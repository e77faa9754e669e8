"""Tests for play log parsing. The malformed payloads and timestamps are synthetic."""

import pytest
from pyspark.sql import functions as F

from houselights.operators.plays import (
    PLAY_RULES,
    line_outcomes,
    play_candidates,
    play_events,
)
from houselights.sources.literals import literal_table
from tests.support import log_line, rows

VALID_FIELDS = '"act":"aplay","aver":"x-iphone-4.5"'

PARSE_CASES = {
    "an empty line": ("", "field_count"),
    "seven fields": ("\t".join("1234567"), "field_count"),
    "a tab behind the payload": (log_line(f"{{{VALID_FIELDS}}}\t"), "field_count"),
    "a cut-off payload": (log_line(f"{{{VALID_FIELDS}"), "bad_payload"),
    "a cut-off array": (log_line(f"[{{{VALID_FIELDS}}}"), "bad_payload"),
    "text behind the object": (log_line(f"{{{VALID_FIELDS}}} x"), "bad_payload"),
    "a bracket behind the array": (log_line(f"[{{{VALID_FIELDS}}}]]"), "bad_payload"),
    "a forged end behind the array": (
        log_line(f"[{{{VALID_FIELDS}}}],[]] junk"),
        "bad_payload",
    ),
    "a forged end behind the object": (
        log_line(f'{{{VALID_FIELDS}}}],[{{"act":"","idx":""}}]] junk'),
        "bad_payload",
    ),
    "two objects without brackets": (
        log_line(f"{{{VALID_FIELDS}}},{{}}"),
        "bad_payload",
    ),
    "a number among the objects": (log_line(f"[{{{VALID_FIELDS}}},3]"), "bad_payload"),
    "a null among the objects": (log_line(f"[{{{VALID_FIELDS}}},null]"), "bad_payload"),
    "a null payload": (log_line("null"), "bad_payload"),
    "code instead of data": (
        log_line("dict(act='aplay', aver='x-iphone-1')"),
        "bad_payload",
    ),
    "an empty array": (log_line("[]"), "no_play"),
    "an empty object": (log_line("{}"), "no_play"),
    "another action": (log_line('{"act":"play","aver":"aplay-iphone-1"}'), "no_play"),
    "a key in capitals": (log_line('{"ACT":"aplay","aver":"x-iphone-1"}'), "no_play"),
    "no version": (log_line('{"act":"aplay"}'), "bad_version"),
    "a version of two pieces": (
        log_line('{"act":"aplay","aver":"x-iphone"}'),
        "bad_version",
    ),
    "a version outside the header": (
        log_line(f"[{{}},{{{VALID_FIELDS}}}]"),
        "bad_version",
    ),
    "the thirtieth of February": (
        log_line(f"{{{VALID_FIELDS}}}", "20160230120000"),
        "rejected",
    ),
    "hour 24": (log_line(f"{{{VALID_FIELDS}}}", "20160717240000"), "rejected"),
    "a short stamp": (log_line(f"{{{VALID_FIELDS}}}", "20160717123"), "rejected"),
    "an index beyond 32 bits": (
        log_line(f'{{{VALID_FIELDS},"idx":2147483648}}'),
        "rejected",
    ),
    "a fractional index": (log_line(f'{{{VALID_FIELDS},"idx":1.5}}'), "rejected"),
    "a channel of twelve characters": (
        log_line(f'{{{VALID_FIELDS},"lid":"123456789012"}}'),
        "rejected",
    ),
    "a channel of eleven wide characters": (
        log_line(f'{{{VALID_FIELDS},"lid":"{"😀" * 11}"}}'),
        "loaded",
    ),
    "single quotes": (log_line("{'act':'aplay','aver':'x-ipad-1'}"), "loaded"),
    "an escaped action": (log_line('{"act":"\\u0061play","aver":"--"}'), "loaded"),
    "spaces around the payload": (log_line(f" {{{VALID_FIELDS}}} "), "loaded"),
    "impossible seconds": (
        log_line(f"{{{VALID_FIELDS}}}", "20160229235999.5"),
        "loaded",
    ),
}


def make_lines_df(spark, *lines):
    return literal_table(spark, enumerate(lines), "load_date int, line string")


@pytest.fixture(scope="module")
def outcomes(spark):
    outcome_counts_df = line_outcomes(
        make_lines_df(spark, *(line for line, _ in PARSE_CASES.values()))
    )
    return dict(
        zip(
            PARSE_CASES,
            (outcome for _, outcome, _ in rows(outcome_counts_df)),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", PARSE_CASES)
def test_line_has_expected_parse_outcome(outcomes, case):
    assert outcomes[case] == PARSE_CASES[case][1]


def test_candidates_include_only_loaded_and_rejected_lines(spark):
    candidates_df = play_candidates(
        make_lines_df(spark, *(line for line, _ in PARSE_CASES.values()))
    )
    expected = [
        (n, outcome == "loaded")
        for n, (_, outcome) in enumerate(PARSE_CASES.values())
        if outcome.endswith("ed")
    ]
    assert rows(candidates_df.select("load_date", F.isnull("reason"))) == expected


def test_reads_fields_from_header_and_index_from_first_play(spark):
    payload = '[{"aver":"x-aphone-1","uuid":"a","lid":7},{"act":"aplay","uuid":"b","idx":"1"},{"act":"aplay","idx":2}]'
    assert rows(play_events(make_lines_df(spark, log_line(payload)))) == [
        (
            0,
            20160717,
            "9",
            9,
            30,
            "",
            "7",
            "",
            "a",
            "aplay",
            "192.0.2.7",
            "x-aphone-1",
            1,
        )
    ]


def test_falls_back_to_sourceid_for_null_lid_but_not_empty_lid(spark):
    lines_df = make_lines_df(
        spark,
        *(
            log_line(f'{{{VALID_FIELDS},"lid":{lid},"sourceid":"s"}}')
            for lid in ('""', "null")
        ),
    )
    assert rows(play_events(lines_df), "load_date", "source_id") == [(0, ""), (1, "s")]


def test_platforms_can_be_overridden(spark):
    lines_df = make_lines_df(
        spark,
        log_line('{"act":"aplay","aver":"x-tv-1"}'),
        log_line(f"{{{VALID_FIELDS}}}"),
    )
    assert rows(play_events(lines_df, {"tv": "20"}), "bid") == [("20",), (None,)]


def test_rejected_row_reports_first_reason_and_preserves_raw_values(spark):
    line = log_line(
        f'{{{VALID_FIELDS},"idx":"n/a","uuid":"{"x" * 60}"}}', stamp="yesterday"
    )
    candidates_df = PLAY_RULES.with_record(play_candidates(make_lines_df(spark, line)))
    ((reason, uuid, record),) = rows(candidates_df, "reason", "uuid", "record")
    assert (reason, uuid) == ("bad_value", "x" * 60)
    assert "n/a" in record and "yesterday" in record


def test_preserves_numeric_literals_verbatim_like_profile_parser(spark):
    payloads = (
        f'{{{VALID_FIELDS},"lid":1.50,"did":1e3}}',
        f"{{{VALID_FIELDS},'did':'\":1.50,','lid':-0}}",
    )
    assert rows(
        play_events(make_lines_df(spark, *map(log_line, payloads))), "source_id", "did"
    ) == [
        ("-0", '":1.50,'),
        ("1.50", "1e3"),
    ]
