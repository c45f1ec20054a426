"""Track resampling, simplification for storage, and GeoJSON export."""

from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.geo import CURRENT_POSITION, position, wrap_longitude
from fleetwake.functions.times import (
    floor_time,
    seconds_between,
    seconds_between_sql,
    slot_start,
    time_slot,
    utc_date,
)
from fleetwake.operators.sequences import with_previous
from fleetwake.operators.thinning import simplify_track
from fleetwake.operators.trips import split_trips_into_chunks
from fleetwake.plans.cleaning import CLEAN_TRACK_SQL, read_track
from fleetwake.schemas import DATE, STRING, make_schema
from fleetwake.sinks.tables import Table
from fleetwake.workspace import resolve_output_dir

FIXES_PER_LINE = 1000

_FEATURE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_FEATURE_SCHEMA = """
    properties struct<vehicle_id string, trip_start timestamp, piece int, point_count int>,
    geometry string
"""


def resample(track: DataFrame, interval_s: int = 10, max_gap_s: int = 60) -> DataFrame:
    """Resample positions at multiples of ``interval_s``, interpolating gaps up to ``max_gap_s``.

    Each fix generates the ticks after the previous fix, up to and including its own timestamp.
    """
    last_tick = time_slot("ts", interval_s)
    first_tick = F.coalesce(
        time_slot("previous.ts", interval_s) + 1,
        F.when(floor_time("ts", interval_s) == F.col("ts"), last_tick),
    )
    ticks = (
        with_previous(track, CURRENT_POSITION, max_gap_s)
        .filter(first_tick <= last_tick)
        .withColumn("slot", F.explode(F.sequence(first_tick, last_tick)))
        .withColumn("tick", slot_start("slot", interval_s))
    )
    fraction = seconds_between("previous.ts", "tick") / seconds_between(
        "previous.ts", "ts"
    )
    lat, lon = map(F.col, CURRENT_POSITION)
    prev_lat, prev_lon = map(F.col, position("previous."))
    interpolated_lat = prev_lat + fraction * (lat - prev_lat)
    interpolated_lon = wrap_longitude(
        prev_lon + fraction * wrap_longitude(lon - prev_lon)
    )
    is_interpolated = F.col("tick") != F.col("ts")
    return ticks.select(
        "vehicle_id",
        "tick",
        F.when(is_interpolated, interpolated_lat).otherwise(lat).alias("latitude"),
        F.when(is_interpolated, interpolated_lon).otherwise(lon).alias("longitude"),
        is_interpolated.alias("interpolated"),
    )


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to a common 10-second grid for replay and comparison."""
    return resample(read_track(spark, data_dir))


def simplify(
    track: DataFrame, tolerance_km: float = 0.025, fixes_per_task: int = 50_000
) -> DataFrame:
    """Keep the fixes needed to interpolate all others over time to within ``tolerance_km``."""
    simplified = simplify_track(track, tolerance_km, fixes_per_task)
    return simplified.select("vehicle_id", "ts", "trip_start", *CURRENT_POSITION)


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks for long-term storage, with a maximum position error of 25 metres."""
    return simplify(read_track(spark, data_dir))


def _geometry(points: Column) -> Column:
    def to_geojson(geom_type: str, coordinates: Column) -> Column:
        return F.to_json(
            F.struct(F.lit(geom_type).alias("type"), coordinates.alias("coordinates"))
        )

    line = F.transform(
        points, lambda point: F.array(point["longitude"], point["latitude"])
    )
    return F.when(F.size(points) > 1, to_geojson("LineString", line)).otherwise(
        to_geojson("Point", line[0])
    )


def _open_export_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark, path, make_schema(value=STRING, trip_date=DATE), "text", by="trip_date"
    )


def export_trips(
    track: DataFrame, path: str, fixes_per_line: int = FIXES_PER_LINE
) -> None:
    """Write newline-delimited GeoJSON, one feature per trip chunk, partitioned by trip start date.

    Each call overwrites the entire export.
    """
    point_count = F.size("points").alias("point_count")
    properties = F.to_json(
        F.struct("vehicle_id", "trip_start", "piece", point_count), _FEATURE_OPTIONS
    )
    feature = F.format_string(
        '{"type":"Feature","properties":%s,"geometry":%s}',
        properties,
        _geometry(F.col("points")),
    )
    lines = split_trips_into_chunks(track, fixes_per_line).select(
        feature.alias("value"), utc_date("trip_start").alias("trip_date")
    )
    _open_export_table(track.sparkSession, path).replace(lines)


def read_exported_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read the trip chunks written by :func:`export_trips`, with ``geometry`` as a JSON string."""
    feature = F.from_json("value", _FEATURE_SCHEMA, _FEATURE_OPTIONS).alias("feature")
    features = _open_export_table(spark, path).read().select(feature)
    return features.select("feature.properties.*", "feature.geometry")


def trip_tracks_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every trip as ordered GeoJSON lines for map tools, and return the exported rows."""
    path = join(resolve_output_dir(spark, output_dir), "trip_tracks")
    export_trips(read_track(spark, data_dir), path)
    return read_exported_trips(spark, path)


RESAMPLED_SQL = f"""
WITH track AS {CLEAN_TRACK_SQL},
gaps AS (
    SELECT a.*, b.ts AS next_ts, b.latitude - a.latitude AS north,
           b.longitude - a.longitude AS east
    FROM track a ASOF JOIN track b ON a.vehicle_id = b.vehicle_id AND a.ts < b.ts
    WHERE b.ts <= a.ts + INTERVAL 60 SECONDS),
between_fixes AS (
    SELECT *, {seconds_between_sql("ts", "tick")} / {seconds_between_sql("ts", "next_ts")} AS part,
           longitude + part * if(abs(east) > 180, east - 360 * sign(east)::INT, east) AS unwrapped
    FROM (SELECT *, unnest(range(time_bucket(INTERVAL 10 SECONDS, ts) + INTERVAL 10 SECONDS,
                                 next_ts, INTERVAL 10 SECONDS)) AS tick
          FROM gaps))
SELECT vehicle_id, ts AS tick, latitude, longitude, false AS interpolated
FROM track WHERE epoch_us(ts) % 10000000 = 0
UNION ALL
SELECT vehicle_id, tick, latitude + part * north,
       if(abs(unwrapped) > 180, unwrapped - 360 * sign(unwrapped)::INT, unwrapped), true
FROM between_fixes
"""
