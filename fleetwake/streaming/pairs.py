"""Pairing of streaming fixes, one micro-batch at a time.

Nearly every fix arrives in the same batch as its matches. Each batch is therefore unioned with the
fixes buffered from earlier batches and self-joined like a static table, and only its last seconds
are buffered for the next batch. A stream-stream join produces the same pairs, but writes every fix
to the state store twice and then evicts it, which on a large batch costs far more than the join.

Late data follows watermark semantics. A fix at least ``wait_s`` behind the high-water mark of the
earlier batches is dropped, and one that no on-time fix can match is evicted. A fix timestamped
after its own arrival is paired normally, but does not advance the high-water mark.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetwake.functions.geo import CURRENT_POSITION, position
from fleetwake.operators.pairing import (
    PAIRING_WAIT_S,
    TICK_S,
    pair_with_earlier,
    with_motion,
)
from fleetwake.operators.ranking import INSTANT_KEY, top_n_per_group
from fleetwake.schemas import (
    ARRIVAL_ORDER,
    FIX_SCHEMA,
    STAGED_FIX_SCHEMA,
    LONG,
    make_schema,
)
from fleetwake.sinks.tables import WriteId
from fleetwake.sources.messages import decode_raw_fixes
from fleetwake.sources.topics import Topic
from fleetwake.streaming.lateness import (
    Front,
    is_credible,
    max_credible_event_time,
    start_in_time_order,
)
from fleetwake.streaming.runner import Progress
from fleetwake.workspace import cached

logger = logging.getLogger(__name__)

# Takes buffered fixes, which have ``old_copies``, and new fixes, for which that column is null.
# Returns one row per fix, with its effective count in ``copies``, including ``old_copies``.
DeduplicationRule = Callable[[DataFrame], DataFrame]

_BUFFERED_FIX_SCHEMA = StructType([*FIX_SCHEMA, *make_schema(old_copies=LONG)])


def every_copy(fixes: DataFrame) -> DataFrame:
    """Collapse duplicate fixes into counts, so that each fix is paired once per occurrence."""
    return fixes.groupBy(*INSTANT_KEY, *CURRENT_POSITION).agg(
        F.sum(F.coalesce("old_copies", F.lit(1))).alias("copies"),
        F.zeroifnull(F.sum("old_copies")).alias("old_copies"),
        F.max(is_credible()).alias("is_credible"),
    )


def first_arrival(fixes: DataFrame) -> DataFrame:
    """Deduplicate fixes by vehicle and timestamp, keeping the first to arrive.

    Buffered fixes have null arrival columns, so they sort first.
    """
    deduplicated_df = top_n_per_group(
        fixes, INSTANT_KEY, [*ARRIVAL_ORDER, *CURRENT_POSITION], 1
    )
    old_copies = F.zeroifnull("old_copies").alias("old_copies")
    return deduplicated_df.select(
        *FIX_SCHEMA.names, F.lit(1).alias("copies"), old_copies, is_credible()
    )


def _find_new_pairs(fixes: DataFrame) -> DataFrame:
    """Return all pairs except those already emitted for buffered copies in earlier batches."""
    pairs = pair_with_earlier(fixes, [*CURRENT_POSITION, "copies", "old_copies"])
    total_count, emitted_count = (
        F.col(name) * F.col(f"earlier_{name}") for name in ("copies", "old_copies")
    )
    new_pairs = with_motion(
        pairs.filter(total_count > emitted_count), position("earlier_")
    )
    return new_pairs.select(
        *STAGED_FIX_SCHEMA.names, (total_count - emitted_count).alias("copies")
    )


def start_pairing(
    raw_topic: Topic,
    filter_fixes: Callable[[DataFrame], DataFrame],
    handle: Callable[[DataFrame, WriteId, Front], None],
    config: Progress,
    deduplicate: DeduplicationRule = every_copy,
    wait_s: int = PAIRING_WAIT_S,
) -> StreamingQuery:
    """Start a query that pairs the fixes accepted by ``filter_fixes``.

    ``handle`` receives each batch's new pairs and the updated high-water mark. The pairs have the
    ``STAGED_FIX_SCHEMA`` columns plus ``copies``.
    """

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        fix_buffer = config.memory(
            batch_df.sparkSession,
            "waiting_fixes",
            _BUFFERED_FIX_SCHEMA,
            FIX_SCHEMA.names,
        )
        if fix_buffer.includes(write_id):
            return
        high_water_mark = Front.noted_in(fix_buffer)
        is_late = high_water_mark.is_past("ts", wait_s)
        with cached(
            deduplicate(
                batch_df.unionByName(fix_buffer.read(), allowMissingColumns=True)
            )
        ) as fixes:
            late_copies = F.sum(F.when(is_late, F.col("copies") - F.col("old_copies")))
            max_event_time, late_count = fixes.agg(
                max_credible_event_time(), late_copies
            ).first()
            if late_count:
                logger.warning(
                    "batch %d: ignored %d late fixes", write_id.number, late_count
                )
            on_time_copies = F.when(is_late, F.col("old_copies")).otherwise(
                F.col("copies")
            )
            on_time_fixes = fixes.withColumn("copies", on_time_copies).filter(
                F.col("copies") > 0
            )
            high_water_mark = high_water_mark.advanced(max_event_time)
            handle(_find_new_pairs(on_time_fixes), write_id, high_water_mark)
            recent_fixes = on_time_fixes.filter(
                ~high_water_mark.is_past("ts", wait_s + TICK_S)
            )
            fix_buffer.replace(
                recent_fixes.withColumn("old_copies", F.col("copies")),
                write_id,
                high_water_mark.notes,
            )

    def decode(messages: DataFrame) -> DataFrame:
        return filter_fixes(decode_raw_fixes(messages, keep=ARRIVAL_ORDER))

    return start_in_time_order(raw_topic, decode, process_batch, config)
