"""Scratch storage that survives executor loss: the shared directory set by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetwake.sinks.files import Folder

_PARTITIONS_PER_FILE = 20


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = Folder(spark, tempfile.gettempdir()).make_temporary(
            "fleetwake"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, or a new temporary directory for the application's lifetime."""
    if output_dir is not None:
        return str(output_dir)
    return Folder(spark, get_checkpoint_dir(spark)).make_temporary("fleetwake")


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate the lineage; intended for state in iterative algorithms."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table and read it back.

    Compared with a checkpoint, the table is smaller, supports column pruning, and gives the
    planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = resolve_output_dir(spark)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_compacted(rows: DataFrame) -> DataFrame:
    """Coalesce a small result, such as ids or counts, and materialize it with :func:`written`.

    Shuffle partitions are sized for the full dataset, so each would produce a tiny file. Coalescing
    gives each task several partitions while leaving enough tasks to use all cores.
    """
    spark = rows.sparkSession
    n_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // _PARTITIONS_PER_FILE
    )
    return written(
        rows.coalesce(max(n_partitions, spark.sparkContext.defaultParallelism))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
