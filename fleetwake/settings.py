"""Library-specific Spark settings. They control work distribution and never affect results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer setting that can be overridden with the Spark config key ``name``."""

    name: str
    default: int

    def read(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.name, None) or self.default)


# Maximum measured size at which a lookup table is broadcast.
BROADCAST_LIMIT_BYTES = Setting("spark.fleetwake.broadcastLimitBytes", 64 * 2**20)
# Skewed keys and repeated rows above this row count are salted across multiple tasks.
ROWS_PER_SALT_BUCKET = Setting("spark.fleetwake.rowsPerShare", 100_000)
# Width of the time slices used to partition tracks; 0 derives it from the cluster size.
SLICE_SECONDS = Setting("spark.fleetwake.sliceSeconds", 0)
# A file-based topic larger than this is read in batches of this size.
BATCH_BYTES = Setting("spark.fleetwake.batchBytes", 32 * 2**30)
