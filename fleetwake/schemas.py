"""Schema definitions for topics, tables and stores.

Timestamps are UTC instants, coordinates are degrees, distances are km and speeds are km/h.
The event time of a fix is named ``timestamp`` in messages and ``ts`` in tables.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
TIMESTAMP = TimestampType()
DATE = DateType()


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


MESSAGE_SCHEMA = make_schema(
    msg_offset=LONG,
    msg_partition=IntegerType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    arrived_at=TIMESTAMP,
)
ARRIVAL_ORDER = ("arrived_at", "msg_partition", "msg_offset")

RAW_VALUE_SCHEMA = make_schema(
    vehicle_id=STRING, latitude=DOUBLE, longitude=DOUBLE, timestamp=TIMESTAMP
)
ENRICHED_VALUE_SCHEMA = StructType(
    [*RAW_VALUE_SCHEMA, *make_schema(distance_km=DOUBLE, speed=DOUBLE)]
)

FIX_SCHEMA = make_schema(
    vehicle_id=STRING, latitude=DOUBLE, longitude=DOUBLE, ts=TIMESTAMP
)
STAGED_FIX_SCHEMA = StructType(
    [*FIX_SCHEMA, *make_schema(distance_km=DOUBLE, speed=DOUBLE)]
)
LOCATION_SCHEMA = make_schema(
    location_name=STRING, latitude=DOUBLE, longitude=DOUBLE, radius_km=DOUBLE
)

VEHICLE_RECORD_SCHEMA = make_schema(
    vehicle_id=STRING, total_distance_km=DOUBLE, speed_5m_average=DOUBLE
)
SUMMARY_RECORD_SCHEMA = StructType(
    [*VEHICLE_RECORD_SCHEMA, *make_schema(last_ts=TIMESTAMP)]
)
FASTEST_RECORD_SCHEMA = make_schema(
    minute_key=STRING, vehicle_id=STRING, max_speed=DOUBLE
)
LOCATION_RECORD_SCHEMA = make_schema(location_name=STRING, vehicles_count=LONG)

TABLE_SCHEMAS = {
    "location_messages": MESSAGE_SCHEMA,
    "enriched_messages": MESSAGE_SCHEMA,
    "gps_fixes": FIX_SCHEMA,
    "staged_fixes": STAGED_FIX_SCHEMA,
    "locations": LOCATION_SCHEMA,
    "vehicle_store": VEHICLE_RECORD_SCHEMA,
    "fastest_store": FASTEST_RECORD_SCHEMA,
    "summary_updates": StructType(
        [*make_schema(batch_id=LONG), *VEHICLE_RECORD_SCHEMA]
    ),
}
