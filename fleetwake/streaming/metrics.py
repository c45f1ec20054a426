"""The consumer's running metrics, each defined by its aggregates and its output sink.

These metrics have no state expiry or watermark, so every message is counted regardless of lateness.
Their state is one row per vehicle or per minute.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.aggregates import fastest_vehicle, latest_fix
from fleetwake.functions.geo import START_NAME, is_in_range, is_near_start
from fleetwake.functions.times import format_utc
from fleetwake.functions.values import all_not_null
from fleetwake.operators.spatial import count_vehicles_per_location
from fleetwake.schemas import FIX_SCHEMA
from fleetwake.sinks.stores import KeyedStore, RecordSink
from fleetwake.sinks.tables import WriteId

# Maps each vehicle record field to its aggregate function and input column.
# Despite its name the average is over all time; see windows.py for the five-minute one.
VEHICLE_FIELDS = {
    "total_distance_km": (F.sum, "distance_km"),
    "speed_5m_average": (F.avg, "speed"),
}


@dataclass(frozen=True)
class Metric:
    """Running ``aggregates`` per ``key`` over the input columns in ``reads``.

    After each micro-batch, ``publish`` receives the key and aggregates of the updated groups.
    """

    key: Literal["vehicle_id", "minute_start"]
    reads: Sequence[str]
    aggregates: Mapping[str, Column]
    publish: Callable[[DataFrame, WriteId | None], None]


def vehicle_totals(
    sink: RecordSink, fields: Sequence[str] = (*VEHICLE_FIELDS,)
) -> Metric:
    """Build a metric for total distance and average speed per vehicle, limited to ``fields``."""
    field_specs = {name: VEHICLE_FIELDS[name] for name in fields}
    input_columns = [column for _, column in field_specs.values()]
    aggregates = {
        name: agg_func(column) for name, (agg_func, column) in field_specs.items()
    }
    return Metric("vehicle_id", input_columns, aggregates, sink.upsert)


def fastest_by_minute(sink: RecordSink) -> Metric:
    """Build a metric for the fastest vehicle per minute, updated as late messages arrive."""

    def publish(minute_aggs: DataFrame, write_id: WriteId | None) -> None:
        records = minute_aggs.select(
            format_utc("minute_start"), "fastest_vehicle", "max_speed"
        )
        sink.upsert(records.toDF("minute_key", "vehicle_id", "max_speed"), write_id)

    aggregates = {"fastest_vehicle": fastest_vehicle(), "max_speed": F.max("speed")}
    return Metric("minute_start", ["ts", "speed"], aggregates, publish)


def latest_positions(
    sink: RecordSink,
    in_range_only: bool = True,
    then: Callable[[WriteId | None], None] | None = None,
) -> Metric:
    """Build a metric for each vehicle's latest position by event time.

    The optional ``then`` callback runs after every upsert.
    """

    def publish(vehicle_aggs: DataFrame, write_id: WriteId | None) -> None:
        sink.upsert(vehicle_aggs.select("vehicle_id", "latest_fix.*"), write_id)
        if then:
            then(write_id)

    is_valid = (
        all_not_null(FIX_SCHEMA.names) & is_in_range()
        if in_range_only
        else all_not_null(FIX_SCHEMA.names)
    )
    return Metric(
        "vehicle_id", FIX_SCHEMA.names, {"latest_fix": latest_fix(is_valid)}, publish
    )


def vehicles_near_start(position_store: KeyedStore, count_sink: RecordSink) -> Metric:
    """Build a metric counting vehicles last seen in the starting zone, including inactive ones."""

    def update_count(write_id: WriteId | None) -> None:
        count_expr = F.count_if(is_near_start()).alias("vehicles_count")
        count_sink.upsert(
            position_store.read().agg(
                F.lit(START_NAME).alias("location_name"), count_expr
            ),
            write_id,
        )

    return latest_positions(position_store, in_range_only=False, then=update_count)


def vehicles_near_locations(
    position_store: KeyedStore, count_sink: RecordSink, locations: DataFrame
) -> Metric:
    """Build a metric counting vehicles last seen in each location, reset to 0 once all leave."""

    def update_counts(write_id: WriteId | None) -> None:
        count_sink.upsert(
            count_vehicles_per_location(position_store.read(), locations), write_id
        )

    return latest_positions(position_store, then=update_counts)
