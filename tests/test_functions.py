import hashlib
from urllib.parse import unquote

from pyspark.sql import functions as F

from houselights.functions import numbers, pages, signing, text, times
from tests.support import evaluate_expression, parse_datetime


def test_cents_to_units_rounds_half_away_from_zero(spark):
    cents = [149, 150, 250, -149, -150, 40, 2**63 - 1]
    assert evaluate_expression(
        spark, numbers.cents_to_units(F.col("x")), "bigint", cents
    ) == [1, 2, 3, -1, -2, 0, 2**63 // 100]


def test_rounded_quotient_rounds_half_up(spark):
    quotient = numbers.rounded_quotient(F.col("x")[0], F.col("x")[1], 4).cast("double")
    pairs = [[1, 160], [23, 160], [10, 30], [1, 0]]
    assert evaluate_expression(spark, quotient, "array<bigint>", pairs) == [
        0.0063,
        0.1438,
        0.3333,
        None,
    ]


def test_percentages_have_five_decimals(spark):
    percent = numbers.format_percent(F.col("x")[0], F.col("x")[1])
    fractions = [[2, 3], [1, 1], [0, 5], [1, 256]]
    assert evaluate_expression(spark, percent, "array<bigint>", fractions) == [
        "66.66667%",
        "100.00000%",
        "0.00000%",
        "0.39063%",
    ]


def test_epoch_parts_uses_given_time_zone(spark):
    assert evaluate_expression(
        spark, F.array(*times.epoch_parts("x")), "bigint", [1468771259]
    ) == [[20160717, 16, 0]]
    shanghai_parts = F.array(*times.epoch_parts("x", "Asia/Shanghai"))
    assert evaluate_expression(spark, shanghai_parts, "bigint", [1468771259]) == [
        [20160718, 0, 0]
    ]


def test_minute_index_round_trips_in_session_time_zone_dst_gap(spark):
    dst_gap_time = parse_datetime("2017-03-12 02:30")
    assert evaluate_expression(
        spark,
        times.minute_index_to_timestamp(times.timestamp_to_minute_index("x")),
        "timestamp_ntz",
        [dst_gap_time],
    ) == [dst_gap_time]


def test_parse_numeric_id_accepts_only_ascii_digits(spark):
    values = ["007", "9" * 18, "9" * 19, "7\n", " 7", "+7", "７", "", None]
    assert evaluate_expression(
        spark, text.parse_numeric_id(F.col("x")), "string", values
    ) == [7, 10**18 - 1, *[None] * 7]


def test_pages_split_into_category_and_title(spark):
    parts = F.array(*pages.split_page(F.col("x")))
    assert evaluate_expression(
        spark, parts, "string", ["", "搜索", "点播||t||x", "||t", "a|||b", None]
    ) == [
        ["启动app", ""],
        ["搜索", ""],
        ["点播", "t"],
        ["", "t"],
        ["a", "|b"],
        [None, None],
    ]


def test_unlisted_categories_share_one_page_type(spark):
    types = evaluate_expression(
        spark,
        pages.page_type(F.col("x")),
        "string",
        ["收藏", "离线播放", pages.OTHER_PAGES, None],
    )
    assert types == [
        "其他页",
        "功能页",
        pages.UNLISTED_PAGE_TYPE,
        pages.UNLISTED_PAGE_TYPE,
    ]


def test_signature_hashes_sorted_lowercased_params(spark):
    # The secret is a dummy value.
    signature = signing.sign_params(
        {"invoker": F.lit("pc"), "data": F.col("x")}, F.lit("Test-Key")
    )
    expected = hashlib.sha1(
        b'data={"uuid": "a|b"}&invoker=pc&secret_key=test-key'
    ).hexdigest()
    assert evaluate_expression(spark, signature, "string", ['{"uuid": "A|b"}']) == [
        expected
    ]


def test_percent_encoding_round_trips(spark):
    original = '{"a b+c":"用/&=|"}'
    (encoded,) = evaluate_expression(
        spark, signing.percent_encode(F.col("x")), "string", [original]
    )
    assert unquote(encoded) == original and not set(encoded) & set('+ &="')
