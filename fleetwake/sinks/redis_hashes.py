"""Upserts into Redis hashes, for dashboards that need point lookups."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetwake.sinks.tables import WriteId


def connect_to_redis(url: str) -> Any:
    """Create a client for ``url``. The optional ``redis`` package is needed only on executors."""
    try:
        import redis
    except ImportError as error:
        raise ImportError(
            "writing to Redis needs the redis package on every executor"
        ) from error
    return redis.Redis.from_url(url)


@dataclass(frozen=True)
class RedisHashSink:
    """A sink that writes one hash per ``key`` column value, with the other columns as fields.

    Each task writes its own partition, one request per Arrow batch. Fields are set and never
    incremented, so task retries and micro-batch replays are idempotent.
    """

    url: str
    key: str
    connect: Callable[[str], Any] = connect_to_redis

    def upsert(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Upsert the non-null fields of ``df``, which must have at most one row per key."""
        df.mapInArrow(self._send, "sent bigint").write.save(
            format="noop", mode="append"
        )

    def _send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with self.connect(self.url) as client:
            for batch in batches:
                pipeline = client.pipeline(transaction=False)
                for row in batch.to_pylist():
                    redis_key = row.pop(self.key)
                    fields = {
                        field: value
                        for field, value in row.items()
                        if value is not None
                    }
                    if fields:
                        pipeline.hset(redis_key, mapping=fields)
                pipeline.execute()
                yield pa.record_batch({"sent": [batch.num_rows]})
