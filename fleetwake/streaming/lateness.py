"""Late data handling for live feeds and rate-limited backlogs.

A job that evicts old state must drop fixes that arrive after the eviction. That is correct on a
live feed, but a rate-limited backlog spans several batches in arbitrary event-time order, and none
of it should count as late. Both entry points here therefore drain a rate-limited topic's backlog
first, with the same result as a single batch, and return the query that continues from there.
"""

import hashlib
from collections.abc import Callable
from datetime import date, timedelta
from itertools import pairwise
from posixpath import join
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwake.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    shift_time,
    time_slot,
    utc_date,
)
from fleetwake.functions.values import ColumnOrName
from fleetwake.sinks.files import COMMITS_DIR, Folder
from fleetwake.sinks.stores import KeyedStore
from fleetwake.sinks.tables import Part, Table, WriteId
from fleetwake.sources.topics import Topic, is_rate_limited, without_rate_limit
from fleetwake.streaming.runner import BatchHandler, Progress, start_job, await_queries

ALLOWED_LATENESS_S = 300
# A fix timestamped more than this after its arrival time indicates clock skew.
CLOCK_TOLERANCE_S = 5

# Spark's watermark starts in 1970, so shift year 1 past it. Whole days keep windows aligned.
_EVENT_TIME_SHIFT_S = 720_000 * DAY
_UNBOUNDED_DURATION_S = 4_000_000 * DAY
_POLL_INTERVAL_S = 5

Decoder = Callable[[DataFrame], DataFrame]


class Front(NamedTuple):
    """A feed's high-water mark: the event time of its latest credible fix, in microseconds."""

    micros: int | None = None

    @classmethod
    def noted_in(cls, store: KeyedStore) -> "Front":
        """Load the high-water mark from the metadata of ``store``."""
        return cls(store.notes().get("front"))

    @property
    def notes(self) -> dict:
        """The metadata to persist with the contents of a store."""
        return {"front": self.micros}

    def advanced(self, micros: int | None) -> "Front":
        """Return the mark after a batch whose :func:`max_credible_event_time` is ``micros``."""
        return Front(max({self.micros, micros} - {None}, default=None))

    def is_past(self, ts: ColumnOrName, seconds: int) -> Column:
        """Return whether the high-water mark is at least ``seconds`` past ``ts``."""
        if self.micros is None:
            return F.lit(False)
        return F.unix_micros(ts) <= self.micros - seconds * MICROS_PER_SECOND


def is_credible() -> Column:
    """Flag fixes that may advance the high-water mark. Future-dated ones would make others late."""
    return (F.col("ts") <= shift_time("arrived_at", CLOCK_TOLERANCE_S)).alias(
        "is_credible"
    )


def with_credibility(fixes: DataFrame) -> DataFrame:
    """Replace the ``arrived_at`` column with an ``is_credible`` flag."""
    return fixes.select("*", is_credible()).drop("arrived_at")


def max_credible_event_time() -> Column:
    """Return the maximum credible event time in microseconds, for :meth:`Front.advanced`."""
    return F.max(F.when(F.col("is_credible"), F.unix_micros("ts")))


def start_in_time_order(
    topic: Topic,
    decode: Decoder,
    handle: BatchHandler,
    config: Progress,
    time: str = "ts",
) -> StreamingQuery:
    """Start a job whose ``handle`` manages its own state and expects batches ordered by ``time``.

    A rate-limited backlog is decoded batch by batch into a staging table partitioned by day, then
    replayed to ``handle`` as the same number of consecutive time ranges. Each batch and each range
    is committed separately.
    """
    decoded_df = decode(topic.stream())
    staged_df = decoded_df.withColumns(
        {"second": time_slot(time, 1), "day": utc_date(time)}
    )
    backlog = Table(
        decoded_df.sparkSession,
        join(config.checkpoint, "backlog"),
        staged_df.schema,
        by="day",
    )

    def stage_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        backlog.append(batch_df.sortWithinPartitions("day", "second"), write_id)

    if is_rate_limited(topic) or backlog.parts():
        _drain_backlog(backlog, handle)
        await_queries(start_job(staged_df, stage_batch, Progress(config.checkpoint)))
        _plan_backlog_batches(backlog)
        _drain_backlog(backlog, handle)
        decoded_df = (
            decoded_df if config.every else decode(without_rate_limit(topic).stream())
        )
    return start_job(decoded_df, handle, config)


def _plan_name(parts: list[Part]) -> str:
    return (
        "backlog-"
        + hashlib.sha256(" ".join(part.folder for part in parts).encode()).hexdigest()
    )


def _plan_backlog_batches(backlog: Table) -> None:
    """Persist the time range boundaries, in seconds, so that a restart replays the same ranges."""
    if parts := backlog.parts():
        n_batches = len({part.folder.rpartition("/")[2] for part in parts})
        quantiles_expr = F.percentile_approx(
            "second", [n / n_batches for n in range(n_batches)]
        )
        min_max_exprs = [F.min("second"), F.max("second") + 1]
        quantiles, *outer_bounds = (
            backlog.rows_of(parts).agg(quantiles_expr, *min_max_exprs).first()
        )
        plan = {"cuts": sorted({*quantiles, *outer_bounds})}
        Folder(backlog.spark, backlog.path).set_marker(_plan_name(parts), plan)


def _drain_backlog(backlog: Table, handle: BatchHandler) -> None:
    """If a batch plan exists, pass each time range to ``handle`` and then clear the backlog."""
    parts = backlog.parts()
    plan = Folder(backlog.spark, backlog.path).marker(_plan_name(parts))
    if plan is None:
        return
    for batch_id, (start, end) in enumerate(pairwise(plan["cuts"])):
        first_day, last_day = (
            str(date(1970, 1, 1) + timedelta(s // DAY)) for s in (start, end - 1)
        )
        pruned_df = backlog.rows_of(
            [part for part in parts if first_day <= part.period <= last_day]
        )
        batch_df = pruned_df.filter(F.col("second").between(start, end - 1))
        handle(
            batch_df.drop("second", "day", "batch"),
            WriteId(_plan_name(parts), batch_id),
        )
    backlog.swap(parts, backlog.rows_of([]))


def start_watermarked(
    topic: Topic,
    decode: Decoder,
    start_query: Callable[[DataFrame, Progress], StreamingQuery],
    config: Progress,
    wait_s: int = ALLOWED_LATENESS_S,
    trust_clocks: bool = False,
) -> StreamingQuery:
    """Start a stateful query over fixes with a watermark delay of ``wait_s`` on ``ts``.

    ``decode`` must return fixes flagged by :func:`with_credibility`. All of them are passed to
    ``start_query``, but only credible ones advance the watermark unless ``trust_clocks`` is set.

    Event times are shifted into the future; use :func:`restore_event_time` to shift results back.
    The watermark is held back while a rate-limited backlog is processed. A heartbeat with the
    backlog's maximum event time, visible only to the watermark, then lets it catch up.
    """

    def read_with_watermark(source: Topic, delay_s: int) -> DataFrame:
        fixes = decode(source.stream()).withColumn(
            "ts", shift_time("ts", _EVENT_TIME_SHIFT_S)
        )
        reader = fixes.sparkSession.readStream.schema("newest string")
        heartbeats = reader.json(
            join(config.checkpoint, "ticks", COMMITS_DIR, "*")
        ).selectExpr(
            *("'' AS vehicle_id", "true AS is_credible"),
            *("timestamp(newest) AS ts", "timestamp(newest) AS tick"),
        )
        watermark_ts = F.when(F.col("is_credible") | F.lit(trust_clocks), F.col("ts"))
        # A filter on the watermarked column itself is not pushed below the watermark.
        watermarked_df = (
            fixes.unionByName(heartbeats, allowMissingColumns=True)
            .withColumn("front", watermark_ts.otherwise(F.timestamp_seconds(F.lit(0))))
            .withWatermark("front", f"{delay_s} seconds")
            .filter(~F.col("front").eqNullSafe(F.col("tick")))
        )
        # Stateful operators apply the watermark to the column that carries its metadata.
        annotated_df = watermarked_df.withMetadata(
            "ts", watermarked_df.schema["front"].metadata
        )
        return annotated_df.drop("front", "tick", "is_credible")

    if is_rate_limited(topic):
        backlog_df = read_with_watermark(topic, _UNBOUNDED_DURATION_S)
        heartbeat_dir = Folder(
            backlog_df.sparkSession, join(config.checkpoint, "ticks")
        )
        _emit_heartbeats_until_done(
            start_query(backlog_df, Progress(config.checkpoint)), heartbeat_dir
        )
    return start_query(
        read_with_watermark(
            topic if config.every else without_rate_limit(topic), wait_s
        ),
        config,
    )


def restore_event_time(ts: ColumnOrName) -> Column:
    """Undo the event-time shift applied by :func:`start_watermarked`."""
    return shift_time(ts, -_EVENT_TIME_SHIFT_S)


def _emit_heartbeats_until_done(query: StreamingQuery, heartbeat_dir: Folder) -> None:
    """Await ``query``, writing a heartbeat for each distinct max event time its batches report."""
    seen_times, is_done = {None}, False
    try:
        while not is_done:
            is_done = query.awaitTermination(_POLL_INTERVAL_S)
            reported_times = {
                progress.eventTime.get("max") for progress in query.recentProgress
            }
            for max_event_time in reported_times - seen_times:
                heartbeat_dir.set_marker(uuid4().hex, {"newest": max_event_time})
            seen_times |= reported_times
    finally:
        query.stop()
