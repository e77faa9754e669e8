"""Tests for profiles and the profile service. All users, phone numbers and secrets are fake test data."""

import hashlib
import json
from collections import Counter
from dataclasses import replace
from urllib.parse import parse_qsl

import pytest
from pyspark.sql import functions as F

from houselights.days import Days
from houselights.operators.profile_requests import batch_ids, sign_requests
from houselights.operators.profiles import parse_profiles
from houselights.operators.summary import SUMMARY_SCHEMA
from houselights.plans.jobs import backfill
from houselights.plans.new_users import write_new_users
from houselights.plans.profiles import (
    FailedRequestsError,
    fetch_profiles,
    parse_fetched_profiles,
    merge_profiles,
)
from houselights.sources.literals import literal_table
from houselights.sources.profile_service import (
    ClientCredentials,
    RequestPolicy,
    ProfileService,
    make_http_transport,
)
from houselights.sources.raw import Sources
from houselights.sql_specs import get_spec_sql
from houselights.views import Views
from tests.support import assert_matches_sql, get_physical_plan, make_reply, rows

CREDENTIALS = ClientCredentials(secret="made-up-secret", address="192.0.2.1")
D1, D2 = 20160717, 20160718


def parse_bodies(spark, *bodies):
    return parse_profiles(
        literal_table(spark, [(body,) for body in bodies], "body string")
    )


def test_missing_fields_default_to_empty_and_null_fields_stay_null(spark):
    body = '{"msg":{"key":{"uuid":"u","sex":null,"nickname":"\\u4e2d\\n","ISVIP":1,"level":3}}}'
    assert rows(
        parse_bodies(spark, body),
        "entry_key",
        "uuid",
        "sex",
        "city",
        "nickname",
        "is_vip",
    ) == [("key", "u", None, "", "中\n", "")]


def test_numeric_literals_and_number_like_strings_are_preserved_verbatim(spark):
    body = '{"msg":{"k":{"nickname":"a\\":1.50,","sex":1.50,"city": 1E3 ,"mobile":10000000000000000000000,"isVip":-0}}}'
    assert rows(
        parse_bodies(spark, body), "nickname", "sex", "city", "mobile", "is_vip"
    ) == [('a":1.50,', "1.50", "1E3", "1" + "0" * 22, "-0")]


def test_duplicate_json_keys_keep_last_value(spark):
    body = '{"msg":{"x":{}},"msg":{"a":{"uuid":"1"},"b":{"uuid":"2"},"a":{"uuid":"3","uuid":"4"},"b":null}}'
    assert rows(parse_bodies(spark, body), "entry_key", "uuid") == [("a", "4")]


def test_parser_skips_malformed_json_and_non_object_entries(spark):
    valid = '{"msg":{"k":{"uuid":"u"}}}'
    malformed = [
        None,
        "",
        valid[:-1],
        valid + "x",
        valid + ",{}",
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    malformed.append('{"msg":[{"uuid":"u"}]}')
    mixed_types = '{"msg":{"text":"{\\"uuid\\":\\"u\\"}","list":[{}],"number":1,"object":{"nickname":"{n}"}}}'
    assert rows(
        parse_bodies(spark, *malformed, mixed_types), "entry_key", "nickname"
    ) == [("object", "{n}")]


def test_out_of_order_merges_produce_current_profiles(spark, odd_dir, warehouse):
    responses = Sources(spark, odd_dir).table("profile_response")
    for batch_id in (2, 0, 2, 1):
        merge_profiles(
            responses.filter(F.col("response_id") % 3 == batch_id), warehouse.profiles
        )
    assert_matches_sql(
        warehouse.profiles.read().drop("entry_key"),
        odd_dir,
        get_spec_sql("current_profiles"),
    )


def test_new_users_are_stored_once_and_rejects_omit_confidential_values(
    spark, make_sources, warehouse
):
    too_long = {
        "uuid": "c",
        "nickname": "n" * 51,
        "mobile": "000-555",
        "birthday": "1990-01-02",
    }
    responses = [
        make_reply(
            1, {"uuid": "a", "birthday": "1970-01-01"}, {"uuid": "b"}, {"uuid": "c"}
        ),
        make_reply(2, too_long),
    ]
    profiles = Views(make_sources(profile_response=responses)).profiles
    visits = [(D1, "a"), (D2, "a"), (D2, "b"), (D2, "c"), (D2, "no profile")]

    def write_day(day, summary_rows):
        summary_df = literal_table(spark, summary_rows, "date int, uuid string")
        write_new_users(summary_df, profiles, warehouse.new_users, Days.of([day]))

    write_day(D2, visits)
    assert rows(warehouse.new_users.read(), "date", "uuid") == [(D2, "b")]
    write_day(D2, visits)
    write_day(D1, [*visits, (D1, "b")])
    assert rows(warehouse.new_users.read(), "date", "uuid", "birthday") == [
        (D1, "a", None),
        (D2, "b", ""),
    ]
    ((_, reason, uuid, record),) = rows(warehouse.new_users.rejects())
    assert (reason, uuid) == ("too_long", "c") and "n" * 51 in record
    stored_rejects = repr(
        rows(spark.read.parquet(f"{warehouse.new_users.root}/outcome=rejected"))
    )
    assert (
        "n" * 51 in stored_rejects
        and "000-555" not in stored_rejects
        and "1990" not in stored_rejects
    )


def test_batches_are_nearly_full_and_contain_each_user_once(spark):
    users = spark.range(9001).selectExpr(
        f"if(id = 0, {D1}, {D2}) AS date", "string(id) AS uuid"
    )
    batches = rows(batch_ids(users))
    assert sorted(int(uuid) for _, _, uuids in batches for uuid in uuids) == list(
        range(9001)
    )
    assert max(len(uuids) for _, _, uuids in batches) == 50
    assert len({batch[:2] for batch in batches}) == len(batches) <= 1 + 9000 / 48


def test_secret_does_not_leak_into_query_plans_or_output(spark):
    requests = sign_requests(
        literal_table(spark, [(D1, "a")], "date int, uuid string"), CREDENTIALS
    )
    outputs = [
        repr(CREDENTIALS),
        repr(requests.collect()),
        get_physical_plan(requests),
        requests._jdf.queryExecution().toString(),
    ]
    assert not any(CREDENTIALS.secret in text for text in outputs)


def make_fake_transport(call_log, failing_uuids=()):
    """Return a fake transport that logs each call to ``call_log`` and responds 503 to a query's first attempt.

    Retries return a profile for every user except ``nobody``. Queries that include any of ``failing_uuids``
    always raise ``ConnectionError``.
    """
    seen_queries = set()

    def transport(query):
        uuids = json.loads(dict(parse_qsl(query))["data"])["uuid"].split("|")
        with open(call_log, "a") as log:
            log.write("|".join(uuids) + "\n")
        if set(uuids) & set(failing_uuids):
            raise ConnectionError("down")
        if query not in seen_queries:
            seen_queries.add(query)
            return '{"code":503,"msg":"busy"}'
        return json.dumps(
            {
                "msg": {
                    uuid: {"uuid": uuid, "nickname": uuid * 2}
                    for uuid in uuids
                    if uuid != "nobody"
                }
            }
        )

    return transport


def test_fetch_retries_persists_partial_results_and_resumes(spark, tmp_path, warehouse):
    users = literal_table(
        spark,
        [(D1, "a b"), (D1, "nobody"), (D1, "x|y"), (D2, "c")],
        "date int, uuid string",
    )
    responses = warehouse.profile_responses
    policy = RequestPolicy(
        2, max_attempts=3, first_retry_seconds=0, requests_per_wave=1
    )

    with pytest.raises(FailedRequestsError, match="1 users"):
        fetch_profiles(
            users,
            responses,
            ProfileService(
                CREDENTIALS, make_fake_transport(tmp_path / "first", ["c"]), policy
            ),
        )
    assert Counter((tmp_path / "first").read_text().splitlines()) == {
        "a b|nobody": 2,
        "c": 3,
    }

    fetch_profiles(
        users,
        responses,
        ProfileService(CREDENTIALS, make_fake_transport(tmp_path / "second"), policy),
    )
    assert (tmp_path / "second").read_text().splitlines() == ["c", "c"]
    assert rows(
        parse_fetched_profiles(responses.read()), "uuid", "date", "status", "nickname"
    ) == [
        ("a b", D1, "found", "a ba b"),
        ("c", D2, "found", "cc"),
        ("nobody", D1, "unknown", None),
    ]


def test_profile_refresh_fetches_each_user_once(
    spark, make_sources, tmp_path, warehouse
):
    visits = [(D1, "a"), (D1, "nobody"), (D1, ""), (D2, "a"), (D2, "nobody"), (D2, "b")]
    warehouse.user_summary.append(
        literal_table(
            spark, [(*visit, 1, 0, 0, 0, 0) for visit in visits], SUMMARY_SCHEMA
        )
    )
    profile_service = ProfileService(
        CREDENTIALS,
        make_fake_transport(tmp_path / "calls"),
        RequestPolicy(first_retry_seconds=0),
    )
    sources = replace(make_sources(), profile_service=profile_service)
    for day in (D1, D2):
        for job in ("profile_refresh", "new_user_profiles"):
            backfill(job, day, day, sources, warehouse)
    assert (tmp_path / "calls").read_text().splitlines() == [
        "a|nobody",
        "a|nobody",
        "b",
        "b",
    ]
    assert rows(warehouse.new_users.read(), "date", "uuid", "nickname") == [
        (D1, "a", "aa"),
        (D2, "b", "bb"),
    ]


def test_profile_refresh_merges_responses_archived_since_last_run(
    make_sources, warehouse
):
    first_response = make_reply(
        1, {"uuid": "a", "city": "old"}, {"uuid": "b", "city": "kept"}
    )
    for archive in (
        [first_response],
        [first_response, make_reply(2, {"uuid": "a", "city": "new"})],
    ):
        backfill(
            "profile_refresh", D1, D1, make_sources(profile_response=archive), warehouse
        )
    assert rows(warehouse.profiles.read(), "uuid", "city") == [
        ("a", "new"),
        ("b", "kept"),
    ]


def test_profile_refresh_merges_late_response_with_lower_id(make_sources, warehouse):
    for archive in (
        [make_reply(9, {"uuid": "a"})],
        [make_reply(9, {"uuid": "a"}), make_reply(3, {"uuid": "b"})],
    ):
        backfill(
            "profile_refresh", D1, D1, make_sources(profile_response=archive), warehouse
        )
    assert rows(warehouse.profiles.read(), "uuid") == [("a",), ("b",)]


def test_bodies_with_injected_closing_bracket_are_skipped(spark, make_sources):
    # These bodies are intentionally malformed.
    bodies = [
        '{"msg":{"k":{"uuid":"u"}}}' + suffix
        for suffix in (",{}] junk", ',{"msg":{}}] junk', "]")
    ]
    sources = make_sources(
        profile_response=[
            {**make_reply(n), "body": body} for n, body in enumerate(bodies)
        ]
    )
    assert Views(sources).profile_entries.isEmpty()


def test_http_transport_appends_query_to_url():
    # A data URL returns its own content, so no server is needed.
    assert make_http_transport("data:,profiles")("sign=1") == "profiles?sign=1"
