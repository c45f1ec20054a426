"""Replay archived fixes through the streaming jobs as new tracker messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.plans.cleaning import complete_fixes
from fleetwake.sinks.tables import WriteId
from fleetwake.sources.messages import decode_raw_fixes, encode_raw_messages
from fleetwake.sources.tables import GPS_FIXES_SQL, read_table
from fleetwake.sources.topics import Topic, open_output_topic
from fleetwake.workspace import resolve_output_dir


def replay(fixes: DataFrame, raw_topic: Topic, replay_id: str) -> None:
    """Publish complete fixes as raw messages. Idempotent per ``replay_id`` for file-based topics.

    Each vehicle's messages go to one partition in event-time order. File-based topics also use
    the event time as the arrival time; a Kafka broker assigns its own timestamp.
    """
    outgoing = complete_fixes(fixes).withColumn("sent_at", F.col("ts"))
    raw_topic.publish(
        encode_raw_messages(outgoing, keep=["sent_at"]), WriteId(f"replay-{replay_id}")
    )


def replay_archived_fixes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the archived fixes to a raw topic; return them as the enricher would read them."""
    raw_topic = open_output_topic(spark, resolve_output_dir(spark, output_dir), "raw")
    replay(read_table(spark, data_dir, "gps_fixes"), raw_topic, "archive")
    fixes = decode_raw_fixes(raw_topic.read(), keep=["msg_key"])
    return fixes.withColumn("msg_key", F.col("msg_key").cast("string"))


REPLAYED_SQL = f"""
SELECT vehicle_id AS msg_key, * FROM {GPS_FIXES_SQL} WHERE COLUMNS(*) IS NOT NULL
"""
