"""Shared storage for checkpoints and published tables.

On a cluster every executor must see the same folder, so the library never
invents a machine-local path there: it uses the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


CLEANING = "spark.cleaner.referenceTracking.cleanCheckpoints"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, configuring it from ``spark.checkpoint.dir`` when needed.

    Also has Spark remove each checkpoint once no DataFrame refers to it any
    more, unless the application decides that itself: queries write their
    intermediate rows there, which would otherwise pile up.
    """
    sc = spark.sparkContext
    settings = sc._jsc.sc().conf()
    if not settings.contains(CLEANING):
        settings.set(CLEANING, "true")
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="acqlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a plan would otherwise evaluate an expensive input twice; the
    written copy also cuts the lineage, so a lost executor re-reads it rather
    than recomputing it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_root(spark: SparkSession) -> str:
    """Default folder for published tables: ``<spark.checkpoint.dir>/acqlens-tables``."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    base = configured or shared_dir(spark)
    return f"{base.rstrip('/')}/acqlens-tables"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


COMMITS = "_published"


def new_version() -> str:
    """A folder name that nothing else has."""
    return f"v-{uuid.uuid4().hex}"


class CommitConflict(RuntimeError):
    """Another writer made the commit first."""


@dataclass(frozen=True)
class Commit:
    """One state of a published table: its number, the folder written for it, and what its writer noted."""

    number: int
    version: str
    details: dict = field(default_factory=dict)


def _visible(fs, folder) -> list[str]:
    """Names in ``folder`` without hidden side files such as checksums."""
    names = (status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else ()
    return sorted(name for name in names if not name.startswith((".", "_")))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, without hidden ones."""
    return _visible(*_fs(spark, path))


def last_commit(spark: SparkSession, root: str, name: str) -> Commit | None:
    """The newest commit of table ``name``, or None."""
    fs, folder = _fs(spark, f"{root.rstrip('/')}/{name}/{COMMITS}")
    numbers = _visible(fs, folder)
    if not numbers:
        return None
    with _closing(fs.open(spark._jvm.org.apache.hadoop.fs.Path(folder, numbers[-1]))) as file:
        return Commit(int(numbers[-1]), **json.loads(bytes(file.readAllBytes())))


@contextmanager
def _closing(stream):
    try:
        yield stream
    finally:
        stream.close()


def commit(
    spark: SparkSession, root: str, name: str, version: str, after: Commit | None, details: dict | None = None
) -> Commit:
    """Make ``version`` the current state of table ``name``, as the one commit that follows ``after``.

    Commits are numbered, so their order doesn't depend on any clock.  Of two
    writers that both built on ``after`` the first succeeds and the second
    gets a :class:`CommitConflict`.  The commit appears whole or not at all.
    """
    made = Commit(after.number + 1 if after else 1, version, details or {})
    jvm = spark._jvm
    fs, folder = _fs(spark, f"{root.rstrip('/')}/{name}/{COMMITS}")
    partial, final = (jvm.org.apache.hadoop.fs.Path(folder, n) for n in (f".{uuid.uuid4().hex}", f"{made.number:020d}"))
    with _closing(fs.create(partial, False)) as file:
        file.write(bytearray(json.dumps({"version": made.version, "details": made.details}).encode()))
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(fs.makeQualified(partial), fs.makeQualified(final), options)
    except Py4JJavaError as error:
        fs.delete(partial, False)
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            raise CommitConflict(f"{name}: commit {made.number} was made by another writer") from error
        raise
    return made


def publish(
    df: DataFrame, root: str, name: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root`` and make it current.

    Nothing is overwritten: the rows go to a fresh version folder and become
    current with a commit, only once that write has succeeded.  A failed or
    interrupted write is never visible; one that fails removes the partial
    folder it created.  A table replaced as a whole doesn't build on its
    earlier state, so a commit by another writer is simply followed by this
    one.  Returns the version folder.
    """
    spark, version = df.sparkSession, new_version()
    folder = f"{root.rstrip('/')}/{name}/{version}"
    with discard_on_failure(spark, folder):
        df.write.format(fmt).options(**(options or {})).mode("errorifexists").save(folder)
        while True:
            try:
                commit(spark, root, name, version, last_commit(spark, root, name))
                return folder
            except CommitConflict:
                continue


@contextmanager
def discard_on_failure(spark: SparkSession, folder: str):
    """Remove ``folder`` if the block fails; for folders the block itself is creating."""
    try:
        yield
    except BaseException:
        remove_written(spark, folder)
        raise


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a file or folder; callers pass only what they wrote themselves in the same run."""
    fs, folder = _fs(spark, path)
    if fs.exists(folder):
        fs.delete(folder, True)


def forget_commit(spark: SparkSession, root: str, name: str, made: Commit) -> None:
    """Drop an older commit that the caller made itself; no new reader picks it from then on."""
    remove_written(spark, f"{root.rstrip('/')}/{name}/{COMMITS}/{made.number:020d}")


def replace_folder(df: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Write ``df`` as the files of exactly the folder ``path``, in place of what is there.

    The files are written beside it first, so a failed write changes nothing.
    The earlier folder is then removed if its files are those that this
    process wrote there, and otherwise kept beside the new one under a name
    that starts with an underscore.
    """
    spark = df.sparkSession
    parent, _, name = path.rstrip("/").rpartition("/")
    fresh, earlier = (f"{parent}/_{name}-{word}-{uuid.uuid4().hex}" for word in ("new", "replaced"))
    with discard_on_failure(spark, fresh):
        df.write.format(fmt).options(**(options or {})).mode("errorifexists").save(fresh)
        (fs, target), (_, new), (_, old) = (_fs(spark, p) for p in (path, fresh, earlier))
        replaced = fs.exists(target)
        if replaced and not fs.rename(target, old):
            raise OSError(f"cannot replace {path}")
        if not fs.rename(new, target):
            if replaced:
                fs.rename(old, target)
            raise OSError(f"cannot write {path}")
    if replaced and names_in(spark, earlier) == _WRITTEN.get(path):
        remove_written(spark, earlier)
    _WRITTEN[path] = names_in(spark, path)


#: Names of the files that :func:`replace_folder` wrote last, by folder; Spark's file names are unique to each write.
_WRITTEN: dict[str, list[str]] = {}


def read_published(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    schema=None,
    options: dict[str, str] | None = None,
) -> DataFrame | None:
    """The current version of table ``name``, or None when nothing is published yet."""
    current = last_commit(spark, root, name)
    if current is None:
        return None
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{root.rstrip('/')}/{name}/{current.version}")
