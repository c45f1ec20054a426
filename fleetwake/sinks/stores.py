"""Parquet-backed keyed stores with field-level upserts."""

from collections.abc import Iterable, Sequence
from functools import reduce
from posixpath import join
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwake import schemas
from fleetwake.operators.joins import join_lookup
from fleetwake.sinks.files import COMMITS_DIR, Folder, CommitLog
from fleetwake.sinks.tables import WriteId, empty_dataframe

COMPACTION_INTERVAL = 8


class RecordSink(Protocol):
    """A sink that supports upserts."""

    def upsert(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Upsert the non-null fields of ``df``, which must have at most one row per key."""


class _Manifest(NamedTuple):
    """Metadata for one snapshot of a store.

    ``layers`` maps active folders to their versions, oldest first. ``absorbed`` lists the folders
    superseded by the last compaction. ``applied`` holds each writer's last write number, and
    ``fields`` is the union of the fields written by all writers.
    """

    layers: dict[str, int] = {}
    absorbed: list[str] = []
    applied: dict[str, int] = {}
    fields: dict[str, dict] = {}
    notes: dict = {}

    @property
    def schema(self) -> StructType:
        return StructType.fromJson({"fields": list(self.fields.values())})

    def includes(self, write_id: WriteId | None) -> bool:
        return (
            write_id is not None
            and self.applied.get(write_id.writer, -1) >= write_id.number
        )


class KeyedStore:
    """A merge-on-read store with one record per key, where writes update only the given fields.

    A write adds one ``version=N`` folder with only the changed records, so its cost scales with
    the batch size, not the store size. A read takes the latest non-null value of each field. Every
    8th write compacts the previous 7, every 64th the previous 63, and so on, which limits reads
    to a few dozen folders. A commit marker, written last, lists the folders and applied writes, so
    the data and its write id become visible atomically and partial writes are never visible.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self._folder = Folder(spark, path)
        self._ledger = CommitLog(self._folder)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current records, optionally filtered to the key values in ``only``."""
        layers = self._rows_of(self._contents().layers, self.schema)
        return self._newest_fields(layers, self.schema, only)

    def with_all_fields(self) -> "KeyedStore":
        """Return a view of this store whose schema includes fields added by other writers."""
        schema = _Manifest(fields=_fields(self.schema) | self._contents().fields).schema
        return KeyedStore(self.spark, self._folder.path, schema, self.keys)

    def includes(self, write_id: WriteId) -> bool:
        """Return whether ``write_id`` has been applied."""
        return self._contents().includes(write_id)

    def notes(self) -> dict:
        """Return the ``notes`` stored by the last :meth:`replace`."""
        return self._contents().notes

    def upsert(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Upsert the non-null fields of ``df``, which must have at most one row per key.

        The write is skipped if ``write_id`` has already been applied.
        """
        self._add_version(df, write_id, base=None)

    def replace(
        self, df: DataFrame, write_id: WriteId | None = None, notes: dict | None = None
    ) -> None:
        """Overwrite the store with ``df``. Earlier write ids remain marked as applied."""
        self._add_version(df, write_id, base=_Manifest(notes=notes or {}))

    def seed(self, df: DataFrame) -> None:
        """Initialize the store with ``df`` if it has never been written."""
        if not self._contents().layers:
            self.replace(df)

    def discard_older_versions(self) -> None:
        """Delete superseded versions written by this run, without waiting for active readers."""
        for name in self._contents().absorbed:
            self._folder.discard(name)

    def unused(self) -> list[str]:
        """Return the paths of superseded versions, uncommitted versions and old commit markers.

        They are safe to delete when no job is running.
        """
        latest, state = self._ledger.latest()
        versions = set(self._folder.names("version=")) - set(_Manifest(**state).layers)
        markers = [
            join(COMMITS_DIR, CommitLog.name(n))
            for n in self._ledger.numbers()
            if n < latest - 2
        ]
        return [join(self._folder.path, name) for name in (*sorted(versions), *markers)]

    def _contents(self) -> _Manifest:
        return _Manifest(**self._ledger.latest()[1])

    def _rows_of(self, folders: Iterable[str], schema: StructType) -> list[DataFrame]:
        return [
            self.spark.read.schema(schema).parquet(join(self._folder.path, f))
            for f in folders
        ]

    def _newest_fields(
        self, layers: list[DataFrame], schema: StructType, only: DataFrame | None = None
    ) -> DataFrame:
        if not layers:
            return empty_dataframe(self.spark, schema)
        indexed_layers = [
            df.withColumn("_layer", F.lit(index)) for index, df in enumerate(layers)
        ]
        merged = reduce(DataFrame.unionByName, indexed_layers)
        if only is not None:
            merged = join_lookup(merged, only.distinct(), only.columns)
        if len(layers) > 1:
            latest_values = [
                F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_layer"))).alias(
                    name
                )
                for name in schema.names
                if name not in self.keys
            ]
            merged = merged.groupBy(self.keys).agg(*latest_values)
        return merged.select(schema.names)

    def _add_version(
        self, df: DataFrame, write_id: WriteId | None, base: _Manifest | None
    ) -> None:
        """Commit ``df`` on top of ``base``, which defaults to the current snapshot."""
        changes = df.select([name for name in self.schema.names if name in df.columns])
        # Jobs that own different fields may share a store, so retry on commit conflicts.
        while not (current := self._contents()).includes(write_id):
            if self._try_version(changes, write_id, current, base or current):
                return

    def _try_version(
        self,
        changes: DataFrame,
        write_id: WriteId | None,
        current: _Manifest,
        base: _Manifest,
    ) -> bool:
        """Commit the version after ``current``; return False if another writer committed first."""
        version = max(current.layers.values(), default=0) + 1
        retained = {
            name: v
            for name, v in base.layers.items()
            if v <= version - _compaction_span(version)
        }
        superseded = [name for name in current.layers if name not in retained]
        folder = self._folder.new_name(f"version={CommitLog.name(version)}")
        updated = _Manifest(
            retained | {folder: version},
            superseded or current.absorbed,
            current.applied | dict([write_id] if write_id else []),
            base.fields | _fields(self.schema),
            base.notes,
        )
        to_compact = self._rows_of(
            (name for name in base.layers if name not in retained), updated.schema
        )
        merged = self._newest_fields(
            [*to_compact, _align_to_schema(changes, updated.schema)], updated.schema
        )
        try:
            merged.write.parquet(join(self._folder.path, folder))
        except BaseException:
            self._folder.discard(folder)
            raise
        if not self._ledger.advance(version - 1, updated._asdict()):
            self._folder.discard(folder)
            return False
        # Keep newly superseded versions until the next compaction so in-flight reads can finish.
        for name in current.absorbed if superseded else ():
            self._folder.discard(name)
        return True


def _fields(schema: StructType) -> dict[str, dict]:
    return {field.name: field.jsonValue() for field in schema}


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    missing_columns = {
        name: F.lit(None) for name in schema.names if name not in df.columns
    }
    return df.withColumns(missing_columns).select(
        [F.col(f.name).cast(f.dataType) for f in schema]
    )


def _compaction_span(version: int) -> int:
    """Return the number of writes that a version covers.

    This is the largest power of ``COMPACTION_INTERVAL`` that divides ``version``.
    """
    span = 1
    while version % (span * COMPACTION_INTERVAL) == 0:
        span *= COMPACTION_INTERVAL
    return span


def vehicle_store(spark: SparkSession, folder: str) -> KeyedStore:
    """Open the store of total distance and average speed per vehicle."""
    return KeyedStore(
        spark, join(folder, "vehicles"), schemas.VEHICLE_RECORD_SCHEMA, ["vehicle_id"]
    )


def open_summary_store(spark: SparkSession, folder: str) -> KeyedStore:
    """Open the vehicle store, including the last fix timestamp that a rebuild adds."""
    return KeyedStore(
        spark, join(folder, "vehicles"), schemas.SUMMARY_RECORD_SCHEMA, ["vehicle_id"]
    )


def fastest_store(spark: SparkSession, folder: str) -> KeyedStore:
    """Open the store of the fastest vehicle per minute."""
    return KeyedStore(
        spark, join(folder, "fastest"), schemas.FASTEST_RECORD_SCHEMA, ["minute_key"]
    )


def location_store(spark: SparkSession, folder: str) -> KeyedStore:
    """Open the store of nearby vehicle counts per location."""
    return KeyedStore(
        spark, join(folder, "nearby"), schemas.LOCATION_RECORD_SCHEMA, ["location_name"]
    )


def open_position_store(spark: SparkSession, folder: str) -> KeyedStore:
    """Open the store of the latest fix per vehicle."""
    return KeyedStore(
        spark, join(folder, "positions"), schemas.FIX_SCHEMA, ["vehicle_id"]
    )
