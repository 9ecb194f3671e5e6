"""Keyed tables that change a bucket at a time.

Parquet files can't be updated in place.  A table kept here is split into
buckets by a hash of its keys, and a change writes only the buckets whose keys
it touches.  Each commit lists, for every bucket, the version folder that
holds it, so a small change to a large table costs a few buckets and not a new
copy of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acqlens.sources import storage
from acqlens.sources.storage import Commit

BUCKET = "_in_bucket"


class Change:
    """A new version of a table while it is written."""

    def __init__(self, table: BucketedTable, spark: SparkSession, base: Commit | None) -> None:
        self.table, self.spark, self.base = table, spark, base
        self.version = storage.new_version()
        self.folder = f"{table.folder}/{self.version}"
        details = base.details if base else {}
        self.places: dict[str, dict[str, str]] = {part: dict(where) for part, where in details.get("places", {}).items()}
        self.schemas: dict[str, dict] = dict(details.get("schemas", {}))
        self.scratch: list[str] = []

    def stage(self, df: DataFrame, part: str) -> tuple[DataFrame, set[str]]:
        """Write rows needed only for this change; returns them read back, and their buckets."""
        self.scratch.append(f"{self.folder}/{part}")
        buckets = self._write(df, part)
        return self._read(df.schema, [f"{self.folder}/{part}/{BUCKET}={b}" for b in buckets]), set(buckets)

    def earlier(self, part: str, buckets: Iterable[str]) -> DataFrame | None:
        """The given buckets of ``part`` as they are so far, or None if there are none."""
        where = self.places.get(part, {})
        paths = [f"{self.table.folder}/{where[b]}/{part}/{BUCKET}={b}" for b in sorted(buckets) if b in where]
        return self._read(StructType.fromJson(self.schemas[part]), paths) if paths else None

    def rewrite(self, df: DataFrame, part: str, buckets: Iterable[str]) -> DataFrame:
        """Make ``df`` the whole content of ``buckets`` of ``part``; returns it read back."""
        written = self._write(df, part)
        where = self.places.setdefault(part, {})
        for bucket in buckets:
            where.pop(bucket, None)
        where.update(dict.fromkeys(written, self.version))
        self.schemas[part] = df.schema.jsonValue()
        return self._read(df.schema, [f"{self.folder}/{part}/{BUCKET}={b}" for b in written])

    def whole(self, part: str) -> DataFrame:
        """All of ``part`` with this change applied."""
        return self.table.read_places(self.spark, part, self.places, self.schemas)

    def numbered(self, df: DataFrame) -> DataFrame:
        """``df`` with each row's bucket, in the tasks that write it."""
        number = F.pmod(F.xxhash64(*self.table.keys), F.lit(self.table.buckets))
        rows = df.withColumn(BUCKET, number)
        return rows.repartition(BUCKET) if self.table.gather else rows

    def _write(self, df: DataFrame, part: str) -> list[str]:
        path = f"{self.folder}/{part}"
        self.numbered(df).write.partitionBy(BUCKET).mode("errorifexists").parquet(path)
        return [name.partition("=")[2] for name in _bucket_folders(self.spark, path)]

    def _read(self, schema: StructType, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


def _bucket_folders(spark: SparkSession, path: str) -> list[str]:
    fs, folder = storage._fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.getPath().getName().startswith(f"{BUCKET}="))


class BucketedTable:
    """One or more tables with the same ``keys``, committed together under ``root/name``.

    ``buckets`` holds for a table's whole life; on a large cluster choose it
    so that a bucket has some hundred megabytes.  ``keep`` commits of this
    object stay readable; what only older ones need is removed, as far as
    this object wrote it.

    ``gather`` brings the rows of a bucket together before they are written,
    which suits small changes from many tasks.  Without it each task writes a
    file of its own to every bucket, and large changes are shuffled once less.
    """

    def __init__(
        self, root: str, name: str, keys: Sequence[str], buckets: int = 16, keep: int = 3, gather: bool = True
    ) -> None:
        self.root, self.name, self.keys, self.buckets, self.keep = root.rstrip("/"), name, list(keys), buckets, keep
        self.folder, self.gather = f"{self.root}/{name}", gather
        self._made: list[Commit] = []
        self._written: set[str] = set()

    def last(self, spark: SparkSession) -> Commit | None:
        return storage.last_commit(spark, self.root, self.name)

    @contextmanager
    def change(self, spark: SparkSession, base: Commit | None, note: dict) -> Iterator[Change]:
        """Write a new version on top of ``base``; it is committed, with ``note``, when the block ends without an error."""
        change = Change(self, spark, base)
        with storage.discard_on_failure(spark, change.folder):
            yield change
            details = {"places": change.places, "schemas": change.schemas, **note}
            made = storage.commit(spark, self.root, self.name, change.version, base, details)
        for path in change.scratch:
            storage.remove_written(spark, path)
        self._written.add(change.version)
        self._retire(spark, made)

    def _retire(self, spark: SparkSession, made: Commit) -> None:
        self._made.append(made)
        while len(self._made) > self.keep:
            storage.forget_commit(spark, self.root, self.name, self._made.pop(0))
        needed = {c.version for c in self._made}
        needed |= {v for c in self._made for where in c.details["places"].values() for v in where.values()}
        for version in self._written - needed:
            storage.remove_written(spark, f"{self.folder}/{version}")
        self._written &= needed

    def read(self, spark: SparkSession, part: str) -> DataFrame | None:
        """All of ``part`` as last committed, or None before the first commit."""
        last = self.last(spark)
        if last is None or part not in last.details["schemas"]:
            return None
        return self.read_places(spark, part, last.details["places"], last.details["schemas"])

    def read_places(self, spark: SparkSession, part: str, places: dict, schemas: dict) -> DataFrame:
        schema = StructType.fromJson(schemas[part])
        paths = [f"{self.folder}/{version}/{part}/{BUCKET}={b}" for b, version in sorted(places[part].items())]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
