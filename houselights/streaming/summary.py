"""The daily user summary, updated incrementally from the four streaming feeds."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houselights.defaults import HISTORY
from houselights.functions.text import null_to_empty
from houselights.functions.times import hour_index
from houselights.operators import summary
from houselights.operators.gifts import (
    GIFT_RULES,
    MINUTE_KEYS,
    validate_gift_totals,
    sum_gift_minutes,
    with_gift_minute,
)
from houselights.operators.sets import union_by_name
from houselights.session import cached, run_concurrently
from houselights.sources.tables import collect_distinct_ints
from houselights.streaming.inbox import Inbox
from houselights.streaming.job import StreamJob
from houselights.streaming.journal import Journal

KEYS = list(summary.SUMMARY_KEYS)
ADDITIVE_MEASURES = ("vv_num", "barrage_num", "money")
GIFT_AMOUNT_COLUMNS = ("popularity_inc", "total_price")

# Partial sums of raw gift amounts, one row per minute group and micro-batch.
GIFT_PART_SCHEMA = (
    "hour_index int, date int, uuid string, load_date int, hour int, minute int, invoker_source string, "
    "gift_type string, from_uid string, to_uid string, gid bigint, ip string, popularity_inc bigint, total_price bigint"
)


def _compute_gift_measures(partial_sums: DataFrame) -> DataFrame:
    return summary.gift_measures(
        GIFT_RULES.accepted(validate_gift_totals(sum_gift_minutes(partial_sums)))
    )


class LiveUserSummary(StreamJob):
    """Upserts the summary rows changed by each micro-batch by appending deltas that are summed on read.

    Plays, comments and payments are additive. A gift may belong to an existing minute group, so raw amounts are stored
    by hour and the group is aggregated with and without the new rows. The result therefore matches the nightly summary
    regardless of how the feeds are batched or interleaved.
    """

    @cached_property
    def totals(self) -> Journal:
        return self._journal(
            "user_summary", summary.SUMMARY_SCHEMA, combine=summary.sum_measures
        )

    def arrivals(self, inbox: Inbox) -> DataFrame:
        contributions = union_by_name(
            summary.play_measures(inbox.plays()),
            summary.comment_measures(inbox.comments()),
            with_gift_minute(inbox.table("gift_eventlist")).withColumn(
                "uuid", null_to_empty("from_uid")
            ),
            summary.payment_measures(inbox.payments()),
        )
        return contributions.filter(HISTORY.covers("date"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        gift_parts = self._journal("gift_parts", GIFT_PART_SCHEMA, slot="hour_index")
        sums = (
            F.sum(name).alias(name)
            for name in (*ADDITIVE_MEASURES, *GIFT_AMOUNT_COLUMNS)
        )
        with cached(batch_df.groupBy("uuid", *MINUTE_KEYS).agg(*sums)) as batch_totals:
            new_gifts = batch_totals.filter(F.isnotnull("load_date")).withColumn(
                "hour_index", hour_index()
            )
            prior_gifts = gift_parts.read(
                collect_distinct_ints(new_gifts, "hour_index"), before=batch_id
            ).join(new_gifts, KEYS, "left_semi")
            deltas = summary.sum_measures(
                batch_totals.filter(F.isnull("load_date")).select(
                    *KEYS, *ADDITIVE_MEASURES
                ),
                _compute_gift_measures(union_by_name(prior_gifts, new_gifts)),
                _compute_gift_measures(prior_gifts).selectExpr(
                    *KEYS, "-gift_num AS gift_num", "-gift_price AS gift_price"
                ),
            )
            writes = [
                partial(self.totals.record, deltas, batch_id),
                partial(gift_parts.record, new_gifts, batch_id),
            ]
            run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return summary.filter_engaged(summary.sum_measures(self.totals.read()))
