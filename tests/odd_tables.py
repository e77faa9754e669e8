"""Generate small, low-cardinality raw tables that cover combinations of ties, duplicates, nulls and boundary values.

All accounts, texts and malformed payloads are synthetic test data.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from houselights.operators.page_flow import KEY_PAGES
from tests.support import to_epoch_seconds, log_line, parse_datetime

ACCOUNTS = [
    *(f"u{n}" for n in range(12)),
    *["hot"] * 8,
    "U1",
    "u1 ",
    "用户",
    "😀",
    "a|b",
    "leaf",
    "x" * 51,
    "",
    None,
]
HOSTS = ["h1", "h2", "h3", "u1", "u2", "u3", "hot", "", None]
CHANNELS = ["1", "2", "3", "4", "-1", "123456789012", "", None]
DEVICES = [*(f"d{n}" for n in range(40)), "u1", "", None]
ADDRESSES = ["192.0.2.1"] * 6 + ["192.0.2.2", "2001:db8:0:0:0:0:0:1234", "", None]
DAYS = [
    "2016-07-16",
    "2016-07-17",
    "2016-07-31",
    "2016-08-01",
    "2016-08-06",
    "2016-08-13",
    "2016-08-20",
    "2016-08-21",
]
TIMES_OF_DAY = [
    "00:00:00",
    "00:00:59",
    "00:01:00",
    "00:29:30",
    "00:30:00",
    "00:31:00",
    "11:59:59",
    "12:00:00",
    "23:59:59",
]
PAGES = [
    *KEY_PAGES[:2] * 3,
    "",
    "点播||a",
    "点播||b||c",
    "离线播放||A",
    "点播",
    "||x",
    "开通会员",
    "其他页",
    '说,"x"\n',
    None,
]
BIRTHDAYS = [
    "1970-01-01",
    "0000-00-00",
    "1998-08-01",
    "1996-02-29",
    "1981-07-18",
    "2020-01-01",
    "1990-1-1",
    None,
]
AMOUNTS = [0, 1, 5, 5, 12, -8, 3_000_000_000, None]


class _RandomValues(random.Random):
    def time(self) -> str:
        return f"{self.choice(DAYS)} {self.choice(TIMES_OF_DAY)}"

    def account(self) -> str | None:
        return (
            f"rare{self.randrange(60)}"
            if self.random() < 0.25
            else self.choice(ACCOUNTS)
        )

    def seconds(self) -> int | None:
        if self.random() < 0.06:
            return self.choice(
                [None, 0, -5, 2**31 - 1, 2**31, 1469485367000, 2**63 - 1]
            )
        return to_epoch_seconds(self.time())

    def load_date(self, event_time: str) -> int:
        return int(
            (
                parse_datetime(event_time)
                + dt.timedelta(days=self.choice([0, 0, 0, 0, 1, -1]))
            ).strftime("%Y%m%d")
        )

    def record(self, **choices: list) -> dict:
        return {name: self.choice(values) for name, values in choices.items()}

    def with_repeats(self, records: list[dict]) -> list[dict]:
        return [row for row in records for _ in range(self.choice([1] * 14 + [2, 5]))]

    def some_of(self, record: dict) -> dict:
        return {name: value for name, value in record.items() if self.random() < 0.9}


def _random_log_line(rng: _RandomValues) -> dict:
    header = rng.record(
        aver=[
            "a-iphone-1",
            "a-iphone-10",
            "a-aphone-2",
            "a-ipad-1-b",
            "a-tv-",
            "--",
            "a-iphone",
            "a-ipad-" + "9" * 50,
        ],
        lid=[*CHANNELS, 2],
        sourceid=CHANNELS,
        did=DEVICES,
    )
    header = rng.some_of({**header, "uuid": rng.account()})
    events = [
        rng.some_of(
            rng.record(
                act=["aplay"] * 5 + ["play"],
                idx=[0, 1, 2, "3", -4, "", None, None, "n/a", 2**31],
            )
        )
        for _ in range(2)
    ]
    payload = json.dumps(
        rng.choice([{**header, **events[0]}, [header, *events]]),
        ensure_ascii=rng.random() < 0.5,
    )
    malformed_payloads = [
        payload[:-2],
        payload + "x",
        f"{payload},{payload}",
        payload + "\t",
        "[]",
        "[1]",
        "3",
        "null",
        "",
    ]
    payload = rng.choice(
        [payload] * 40 + [payload.replace('"', "'")] * 4 + malformed_payloads
    )
    event_time = rng.time()
    edge_case_timestamps = ["20160230120000", "197001010000", "999912312359", "-"]
    timestamp = rng.choice(
        [parse_datetime(event_time).strftime("%Y%m%d%H%M%S")] * 30
        + edge_case_timestamps
    )
    return {
        "load_date": rng.load_date(event_time),
        "file_name": "a.log",
        "line": log_line(payload, timestamp),
    }


def _random_comment(rng: _RandomValues) -> dict:
    texts = [
        "666",
        "Wow",
        "wow ",
        "Ｗow",
        "你好世界",
        "😀" * 255,
        "x" * 256,
        " ",
        "",
        None,
    ]
    clients = ["phone", "max-app", "tv", None]
    fields = rng.record(
        device=clients, video_id=CHANNELS, barrage_content=texts, ip=ADDRESSES
    )
    return {**fields, "create_time": rng.seconds(), "uuid": rng.account()}


def _random_gift(rng: _RandomValues) -> dict:
    event_time = rng.time()
    fields = rng.record(
        ctime=[parse_datetime(event_time)] * 40
        + [None, None, dt.datetime.min, dt.datetime.max],
        invoker_source=["liveapp", "mainapp", "tv", None],
        gift_type=["1"] * 6 + ["toolong", "", None],
        to_uid=HOSTS,
        gid=[1, 1, 0, -1, None],
        popularity_inc=AMOUNTS,
        total_price=AMOUNTS,
        ip=ADDRESSES,
    )
    return {**fields, "load_date": rng.load_date(event_time), "from_uid": rng.account()}


def _random_order(rng: _RandomValues) -> dict:
    fields = rng.record(
        platform_id=["1030", "1036", "110", "103", "1032", "1030 ", "999", None],
        product_id=[0, 1, 2, -3, None],
        title=["月卡", "月卡", "会" * 100, "会" * 101, "", None],
        paid_amount=[40, 149, 150, 250, 600, 600, 5_000_000_000_050, -150, 0, None],
        order_status=["3"] * 8 + ["3 ", "1", None],
    )
    return {**fields, "create_time": rng.seconds(), "pay_account": rng.account()}


def _random_page_view(rng: _RandomValues) -> dict:
    day = parse_datetime(rng.choice(DAYS))
    fields = rng.record(
        view_hour=[0, 0, 11, 12, 23, 24, None],
        vid=[
            "1",
            "1",
            "01",
            "2",
            "3",
            "4",
            "5",
            "99",
            "0" * 17 + "6",
            "1" * 19,
            "1\n",
            " 2",
            "１",
            "x",
            "",
            None,
        ],
        liveid=HOSTS,
        did=DEVICES,
        stream_type=[1, 1, 2, 2, 3, 0, None],
    )
    return {
        **fields,
        "view_year": day.year,
        "view_month": day.month,
        "view_day": day.day,
        "uid": rng.account(),
    }


def _random_reply(rng: _RandomValues, response_id: int) -> dict:
    def generate_profile() -> dict:
        fields = rng.record(
            birthday=BIRTHDAYS,
            sex=[1, "2", None],
            province=["东", "西", "", None],
            nickname=["n", 'say "hi"', "😀" * 50, "n" * 51, None],
            mobile=["000"],
            isVip=[0, 1, True],
        )
        return rng.some_of({**fields, "uuid": rng.account()})

    non_object_values = ['{"uuid": "u1"}', None, [1]]
    entries = {
        f"k{rng.randrange(30)}": rng.choice(
            [generate_profile()] * 9 + non_object_values
        )
        for _ in range(12)
    }
    body = json.dumps({"code": 200, "msg": entries})
    body = rng.choice(
        [body] * 20
        + [body[:-1], body + "}", '{"msg": []}', '{"msg": "error"}', f"[{body}]", None]
    )
    return {
        "response_id": response_id,
        "fetched_at": parse_datetime(rng.choice(DAYS[1:5])),
        "body": body,
    }


def _random_player_event(rng: _RandomValues) -> dict:
    """Generate a player event, timed so that timestamp ties and inactivity gaps near 30 minutes are common."""
    noon_ms = 1000 * to_epoch_seconds("2016-08-01 12:00")
    typical_ms = (
        noon_ms
        + 60_000 * rng.choice([0, 0, 1, 10, 29, 30, 31, 59, 60, 61, 90, 120])
        + rng.choice([0, 0, 1])
    )
    boundaries_ms = [
        1000 * to_epoch_seconds(day) + offset
        for day in ("2016-07-17", "2038-01-01")
        for offset in (-1, 0)
    ]
    actions = [
        *["aplay", "frame", "buffer"] * 6,
        *["resume", "heartbeat"] * 2,
        "error",
        "stop",
        "STOP",
        "seek",
        None,
    ]
    return rng.record(
        load_date=[20160801, 20160805],
        play_id=[*range(150), None],
        event_ms=[
            *[typical_ms] * 60,
            *boundaries_ms,
            0,
            noon_ms // 1000,
            2**63 - 1,
            None,
        ],
        act=actions,
        did=["a", "B", "", None],
        source_id=CHANNELS,
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate records for every raw table, keyed by table name."""
    rng = _RandomValues(seed)
    counts = [0, 1, 1, 2, 3, 7, 160, None]
    traffic_keys = {
        "stat_date": [20161023, 20161024, 20161024, 20161030],
        "bid": ["9", "9", "12", "11", None],
    }
    long_tail_fields = {"stat_date": 20161024, "bid": "9", "url": KEY_PAGES[0], "uv": 1}
    tables_allowing_duplicates = {
        "play_log": [_random_log_line(rng) for _ in range(1200)],
        "barrage_audit": [_random_comment(rng) for _ in range(800)],
        "live_channel": [
            rng.record(activity_id=["1000064", "7", "8", None], channel_id=CHANNELS)
            for _ in range(14)
        ],
        "gift_eventlist": [_random_gift(rng) for _ in range(800)],
        "pay_order": [_random_order(rng) for _ in range(600)],
        "live_hour_fact": [_random_page_view(rng) for _ in range(1200)],
        "live_directory": [
            rng.record(
                id=range(1, 9),
                kind=["user", "room", "actor"],
                uid=HOSTS,
                display_name=["a", "a", "a ", None],
            )
            for _ in range(26)
        ],
        "page_edge_day": [
            *(
                rng.record(
                    **traffic_keys, ref_url=PAGES, url=PAGES, pv=counts, uv=counts
                )
                for _ in range(400)
            ),
            *(
                {
                    **long_tail_fields,
                    "ref_url": f"点播||{n}",
                    "pv": rng.choice([n // 3, None, 30, 40]),
                }
                for n in range(200)
            ),
        ],
        "page_day": [
            rng.record(
                **traffic_keys,
                url=PAGES,
                pv=counts,
                uv=counts,
                entrypagecount=counts,
                exitpagecount=counts,
            )
            for _ in range(200)
        ],
        "video_day": [
            rng.record(
                **traffic_keys | {"bid": ["android", "iphone", "Android"]},
                vid=[*range(22), None],
                vv=counts,
            )
            for _ in range(200)
        ],
    }
    titles = ["a", "b", "A", "a ", "", None]
    parent_ids = [0, 1, 1, 2, 9, None]
    return {
        **{
            name: rng.with_repeats(records)
            for name, records in tables_allowing_duplicates.items()
        },
        "profile_response": [
            _random_reply(rng, response_id) for response_id in range(60)
        ],
        "media_catalog": [
            {
                "id": media_id,
                "kind": kind,
                **rng.record(title=titles, pid=parent_ids, rootid=parent_ids),
            }
            for kind, row_count in (("video", 20), ("collection", 3), ("class", 3))
            for media_id in range(row_count)
        ],
        "player_event": rng.with_repeats(
            [_random_player_event(rng) for _ in range(3000)]
        ),
    }
