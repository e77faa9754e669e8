"""Reconstruct plays from player events, with their outcome, time to first frame and stalls.

Each play is modelled as a state machine over its ordered events. A single window per play would cause skew: a player
left running for days, or an id shared by many players, would land in one task. Instead, each 30-minute slot of a play
is evaluated independently from every possible initial state, and only these small partial results are merged in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houselights.days import Days, add_days
from houselights.defaults import HISTORY
from houselights.functions.text import null_to_empty
from houselights.functions.times import epoch_ms_to_timestamp
from houselights.operators.filters import midnight_epoch

# Recognized actions, in tie-breaking order for events in the same millisecond.
PLAYER_ACTIONS = ("aplay", "frame", "buffer", "resume", "heartbeat", "error", "stop")
TERMINAL_ACTIONS = ("error", "stop")
MAX_INACTIVITY_MS = 30 * 60 * 1000
VALID_DAYS = HISTORY.clip(last=20371231)

UNSTARTED, LOADING, PLAYING, STALLED, ENDED = range(5)
# Unlisted (state, action) pairs leave the state unchanged.
TRANSITIONS = {
    (UNSTARTED, "aplay"): LOADING,
    (LOADING, "frame"): PLAYING,
    (PLAYING, "buffer"): STALLED,
    (STALLED, "resume"): PLAYING,
    (STALLED, "heartbeat"): PLAYING,
    **{
        (state, action): ENDED
        for state in (LOADING, PLAYING, STALLED)
        for action in TERMINAL_ACTIONS
    },
}

# Each event is packed into a sortable integer: epoch milliseconds in the high bits, action index in the low bits.
_ACTION_BITS = 3


def _event_time(event: Column) -> Column:
    return F.shiftright(event, _ACTION_BITS)


def _event_action(event: Column) -> Column:
    return event.bitwiseAND(2**_ACTION_BITS - 1)


def _build_play_state(
    state: Column,
    last_event: Column,
    frame_at: Column,
    stalls: Column,
    stall_ms: Column,
) -> Column:
    """Build the accumulator struct for a play: its current state, last applied event and running metrics."""
    metrics = {"frame_at": frame_at, "stalls": stalls, "stall_ms": stall_ms}
    return F.struct(
        state.alias("state"),
        last_event.alias("last"),
        *(col.cast("long").alias(name) for name, col in metrics.items()),
    )


def _initial_play_state(state: int, first_event: Column) -> Column:
    return _build_play_state(F.lit(state), first_event, F.lit(None), F.lit(0), F.lit(0))


def _total_stall_ms(play: Column, event: Column) -> Column:
    return play["stall_ms"] + F.when(
        play["state"] == STALLED, _event_time(event) - _event_time(play["last"])
    ).otherwise(0)


def _apply_event(play: Column, event: Column) -> Column:
    transition_table = [
        TRANSITIONS.get((state, action), state)
        for state in range(ENDED)
        for action in PLAYER_ACTIONS
    ]
    prev_state = play["state"]
    next_state = F.lit(transition_table)[
        play["state"] * len(PLAYER_ACTIONS) + _event_action(event)
    ]
    frame_at = F.when(
        (prev_state == LOADING) & (next_state == PLAYING), _event_time(event)
    ).otherwise(play["frame_at"])
    stalls = play["stalls"] + ((prev_state == PLAYING) & (next_state == STALLED)).cast(
        "int"
    )
    updated_play = _build_play_state(
        next_state, event, frame_at, stalls, _total_stall_ms(play, event)
    )
    return F.when(prev_state == ENDED, play).otherwise(updated_play)


def _apply_slot(play: Column, slot: Column) -> Column:
    slot_result = slot["runs"][play["state"]]
    gap_ms = _event_time(slot["first"]) - _event_time(play["last"])
    has_ended = (play["state"] == ENDED) | (
        (play["state"] != UNSTARTED) & (gap_ms > MAX_INACTIVITY_MS)
    )
    frame_at = F.coalesce(play["frame_at"], slot_result["frame_at"])
    stalls = play["stalls"] + slot_result["stalls"]
    stall_ms = _total_stall_ms(play, slot["first"]) + slot_result["stall_ms"]
    return F.when(has_ended, play).otherwise(
        _build_play_state(
            slot_result["state"], slot_result["last"], frame_at, stalls, stall_ms
        )
    )


def reconstruct_plays(player_events: DataFrame, days: Days = VALID_DAYS) -> DataFrame:
    """Return one row per ``play_id`` that has an ``aplay`` event, using the events in a UTC date range.

    A play starts at its earliest ``aplay``, which also supplies ``did`` and ``source_id``. Its ``outcome`` is the first
    error or stop, or ``silent`` if its events end or have a gap of over 30 minutes before then. After the first frame,
    a ``buffer`` starts a stall that lasts until the next resume or heartbeat, or the end of the play. Duplicate events
    are counted once.
    """
    start_ms, end_ms = (
        1000 * midnight_epoch(day) for day in (days.first, add_days(days.last, 1))
    )
    event_ms, action = F.col("event_ms"), F.col("act")
    valid_events = player_events.filter(
        F.isnotnull("play_id")
        & action.isin(*PLAYER_ACTIONS)
        & (event_ms >= start_ms)
        & (event_ms < end_ms)
    )
    encoded_event = (
        F.shiftleft(event_ms, _ACTION_BITS)
        + F.array_position(F.lit(list(PLAYER_ACTIONS)), action)
        - 1
    )
    start = F.when(
        action == PLAYER_ACTIONS[0],
        F.struct(
            event_ms,
            *(null_to_empty(name).alias(name) for name in ("did", "source_id")),
        ),
    )

    # An inactivity timeout cannot occur within a slot, and the slot's duration bounds its number of distinct events.
    slots = valid_events.groupBy(
        "play_id", F.expr(f"event_ms div {MAX_INACTIVITY_MS}")
    ).agg(
        F.min(start).alias("start"),
        F.sort_array(F.collect_set(encoded_event)).alias("events"),
    )
    first_event = F.col("events")[0]
    slot_results = F.array(
        *(
            F.aggregate("events", _initial_play_state(state, first_event), _apply_event)
            for state in range(ENDED)
        )
    )
    plays = slots.groupBy("play_id").agg(
        F.min("start").alias("start"),
        F.sort_array(
            F.collect_list(
                F.struct(first_event.alias("first"), slot_results.alias("runs"))
            )
        ).alias("slots"),
    )
    final_state = F.aggregate(
        "slots", _initial_play_state(UNSTARTED, F.col("slots")[0]["first"]), _apply_slot
    )
    last_action = F.lit(list(PLAYER_ACTIONS))[_event_action(F.col("play.last"))]
    return (
        plays.filter(F.isnotnull("start"))
        .withColumn("play", final_state)
        .select(
            "play_id",
            "start.did",
            "start.source_id",
            epoch_ms_to_timestamp(F.col("start.event_ms")).alias("started_at"),
            epoch_ms_to_timestamp(_event_time(F.col("play.last"))).alias("ended_at"),
            F.when(last_action.isin(*TERMINAL_ACTIONS), last_action)
            .otherwise("silent")
            .alias("outcome"),
            (F.col("play.frame_at") - F.col("start.event_ms")).alias("first_frame_ms"),
            "play.stalls",
            "play.stall_ms",
        )
    )
