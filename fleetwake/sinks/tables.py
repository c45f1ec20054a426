"""Tables with atomic, idempotent writes, including on object storage."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache
from posixpath import join
from typing import Literal, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwake.functions.times import utc_date
from fleetwake.schemas import STAGED_FIX_SCHEMA, STRING, make_schema
from fleetwake.sinks.files import Folder

DELTA_FORMAT = "delta"


class WriteId(NamedTuple):
    """Idempotency key that lets a sink detect a retried write.

    ``writer`` is a streaming query id or a batch load name; ``number`` increases monotonically.
    """

    writer: str
    number: int = 0

    @property
    def name(self) -> str:
        """The id, escaped for use in a path."""
        return re.sub(
            r"[^\w-]", lambda m: f"~{ord(m[0]):x}~", f"{self.writer}-{self.number}"
        )


class Part(NamedTuple):
    """The ``folder`` of one committed write in one partition.

    ``period`` is the partition value, ``notes`` is the commit metadata, and ``hides`` lists the
    folders that this part supersedes.
    """

    folder: str
    period: str
    notes: dict
    hides: list[str]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(nulls).limit(0)


@dataclass(frozen=True)
class Table:
    """A table stored under ``<by>=<partition>/batch=<write_id>`` that exposes only committed writes.

    ``by`` is the optional partition column. If it is not in the schema, it is derived from the UTC
    date of ``ts``. Each write attempt uses new folders and ends with a commit marker that lists
    them and the folders they replace, so a failed write is never visible and is safe to retry.
    Readers need only the folders and markers of the partitions they read.

    In Delta format, which requires the Delta Lake jars, the transaction log provides these
    guarantees. This class supports only appends and reads for Delta tables.
    """

    spark: SparkSession
    path: str
    schema: StructType
    format: Literal["parquet", "text", "delta"] = "parquet"
    by: str | None = None

    def append(
        self, df: DataFrame, write_id: WriteId, metadata: dict | None = None
    ) -> None:
        """Append ``df`` with commit ``metadata``, unless ``write_id`` is already committed."""
        if self.format == "delta":
            options = {
                "txnAppId": write_id.writer,
                "txnVersion": write_id.number,
                "partitionBy": self.by,
            }
            self._stored(df).write.save(
                self.path, format=DELTA_FORMAT, mode="append", **options
            )
        elif not self.includes(write_id):
            self._commit(df, write_id, [], metadata)

    def includes(self, write_id: WriteId) -> bool:
        """Return whether ``write_id`` has been committed."""
        return self._folder().marker(write_id.name) is not None

    def replace(
        self, df: DataFrame, partitions: Iterable[object] | None = None
    ) -> None:
        """Atomically overwrite the whole table, or the given ``partitions``, with ``df``."""
        self.swap(self.parts(partitions), df)

    def swap(
        self, parts: Sequence[Part], df: DataFrame, metadata: dict | None = None
    ) -> None:
        """Atomically replace ``parts`` with ``df``. Concurrent appends are unaffected.

        Output is rebalanced: small partitions get one file and large ones are split as needed.
        Only one job may swap at a time.
        """
        df = self._stored(df)
        df = df.hint("rebalance", self.by) if self.by else df
        write_id = WriteId(f"rewrite-{uuid4().hex}")
        folder = self._folder()
        self._commit(df, write_id, parts, metadata)
        for part in parts:
            folder.discard(part.folder)
        for name, in_use in self._standing({part.period for part in parts}).items():
            if write_id.name in name and not in_use:
                folder.discard(name)

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read all rows, or only the date partitions from ``first`` to ``last`` inclusive."""
        if self.format == "delta":
            df = self.spark.read.load(self.path, format=DELTA_FORMAT)
            df = df.filter(F.col(self.by) >= first) if first else df
            df = df.filter(F.col(self.by) <= last) if last else df
        else:
            df = self.rows_of(self.parts(self.periods(first, last)))
        return df.select(self.schema.names)

    def rows_of(self, parts: Sequence[Part]) -> DataFrame:
        """Read ``parts``, with a ``batch`` column identifying the write that added each row."""
        schema = StructType([*self.schema, *make_schema(batch=STRING)])
        if not parts:
            return empty_dataframe(self.spark, schema)
        paths = [join(self.path, part.folder) for part in parts]
        df = self.spark.read.load(paths, self.format, schema, basePath=self.path)
        return df.select(schema.names)

    def periods(self, first: date | None = None, last: date | None = None) -> list[str]:
        """List the partition values in storage, optionally within an inclusive date range."""
        if self.by is None:
            return [""]
        values = [
            name.partition("=")[2] for name in self._folder().names(f"{self.by}=")
        ]
        return [
            value
            for value in values
            if str(first or value) <= value <= str(last or value)
        ]

    def parts(self, partitions: Iterable[object] | None = None) -> list[Part]:
        """List the active parts of the whole table or of the given partitions."""
        return [
            part
            for part in self._standing(partitions).values()
            if isinstance(part, Part)
        ]

    def unused(self) -> list[str]:
        """List superseded and uncommitted paths. They are safe to delete if no writer is active."""
        return [
            join(self.path, name)
            for name, in_use in self._standing().items()
            if not in_use
        ]

    def _standing(
        self, partitions: Iterable[object] | None = None
    ) -> dict[str, Part | bool]:
        """Map each folder to its active part, or else to whether it is needed as a tombstone."""
        folder, statuses = self._folder(), {}
        get_marker = cache(folder.marker)
        for partition in self.periods() if partitions is None else map(str, partitions):
            batches = folder.names(self._name(partition, "batch="))
            entries, superseded = (
                dict.fromkeys((self._name(partition, b) for b in batches), False),
                [],
            )
            for batch in batches:
                marker = get_marker(batch.removeprefix("batch=").rpartition(".")[0])
                if marker and marker["batch"] == batch:
                    replaces = [name for name in marker["replaces"] if name in entries]
                    part = Part(
                        self._name(partition, batch),
                        partition,
                        marker["notes"],
                        replaces,
                    )
                    entries[part.folder] = (
                        part if partition in marker["filled"] else bool(replaces)
                    )
                    superseded += replaces
            statuses |= entries | dict.fromkeys(superseded, False)
        return statuses

    def _commit(
        self,
        df: DataFrame,
        write_id: WriteId,
        old_parts: Sequence[Part],
        metadata: dict | None,
    ) -> None:
        folder = self._folder()
        temp_dir = folder.new_name("_draft")
        batch = f"batch={write_id.name}.{uuid4().hex}"
        try:
            self._stored(df).write.save(
                join(self.path, temp_dir), self.format, partitionBy=self.by
            )
            written = Table(
                self.spark, join(self.path, temp_dir), self.schema, by=self.by
            ).periods()
            emptied = sorted({part.period for part in old_parts}.difference(written))
            for partition in emptied:
                folder.write_text(join(temp_dir, self._name(partition, "_emptied")), "")
            self._put_in_place(temp_dir, [*written, *emptied], batch)
        finally:
            folder.discard(temp_dir)
        replaces = [name for part in old_parts for name in (part.folder, *part.hides)]
        marker = {
            "batch": batch,
            "filled": written,
            "replaces": replaces,
            "notes": metadata or {},
        }
        folder.set_marker(write_id.name, marker)

    def _put_in_place(
        self, temp_dir: str, partitions: Sequence[str], batch: str
    ) -> None:
        folder = self._folder()
        for partition in partitions:
            folder.move(
                join(temp_dir, self._name(partition, "")), self._name(partition, batch)
            )

    def _name(self, partition: str, entry: str) -> str:
        return f"{self.by}={partition}/{entry}" if self.by else entry

    def _stored(self, df: DataFrame) -> DataFrame:
        if self.by in (None, *self.schema.names):
            return df.select(self.schema.names)
        return df.select(*self.schema.names, utc_date("ts").alias(self.by))

    def _folder(self) -> Folder:
        if self.format == "delta":
            raise ValueError("a Delta table is changed with Delta Lake's own commands")
        return Folder(self.spark, self.path)


def open_stage_table(spark: SparkSession, path: str, format: str = "parquet") -> Table:
    """Open the table of enriched fixes at ``path``, partitioned by UTC date."""
    return Table(spark, path, STAGED_FIX_SCHEMA, format, by="fix_date")


def open_job_stage_table(spark: SparkSession, job_dir: str) -> Table:
    """Open the Parquet stage table in a job's output directory."""
    return open_stage_table(spark, join(job_dir, "stage"))
