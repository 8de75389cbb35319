"""The stored deal table: Parquet snapshots partitioned by announced_year.

Every write adds a whole new snapshot folder below the table's path. Readers take the newest one that
carries the committer's ``_SUCCESS`` marker, so a write that stops midway changes nothing for them.
A finished Parquet file or folder made by another tool also reads as a table. Few tools leave a marker,
so such a folder is unfinished only while Spark's ``_temporary`` folder lies in it. Old snapshots stay
until the owner of the folder removes them, so queries that still read one keep working.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dealscope.schema import STORED_COLUMNS, STORED_SCHEMA

SNAPSHOT = "snapshot-"
APPLIED = "applied-"  # the batches whose rows the snapshot of the same number holds


class MissingColumnsError(ValueError):
    """The stored table lacks columns of the declared schema."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def _entries(spark: SparkSession, path: str) -> list[str]:
    """Names inside a folder, sorted; none for a file or a missing folder."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath) or fs.getFileStatus(hpath).isFile():
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def current_snapshot(spark: SparkSession, path: str) -> str | None:
    """Where the newest complete contents of the table lie, or None when there are none."""
    names = _entries(spark, path)
    for name in reversed([n for n in names if n.startswith(SNAPSHOT)]):
        if _exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    fs, hpath = _fs_path(spark, path)
    if "_SUCCESS" in names or (fs.exists(hpath) and fs.getFileStatus(hpath).isFile()):
        return path
    others = [n for n in names if not n.startswith((SNAPSHOT, APPLIED, "_", "."))]
    if "_temporary" not in names and any(_holds_parquet(spark, f"{path}/{n}") for n in others):
        return path
    return None


def table_is_complete(spark: SparkSession, path: str) -> bool:
    """True when the table has finished contents to read."""
    return current_snapshot(spark, path) is not None


def _has_data_files(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.getFileStatus(hpath).isFile()) or _holds_parquet(spark, path)


def _holds_parquet(spark: SparkSession, path: str) -> bool:
    """True for a Parquet file, judged by its name, and for a folder with one at any depth."""
    fs, hpath = _fs_path(spark, path)
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False


def read_deal_table(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row, typed by the declared schema, columns in stored order.

    Raises ``FileNotFoundError`` when no write of the table was completed, and
    :class:`MissingColumnsError` when the files lack a stored column, instead
    of silently reading it as null.
    """
    current = current_snapshot(spark, path)
    if current is None:
        raise FileNotFoundError(f"no complete deal table at {path}")
    if _has_data_files(spark, current):
        found = set(spark.read.parquet(current).columns)
        missing = [c for c in STORED_COLUMNS if c not in found]
        if missing:
            raise MissingColumnsError(f"stored table {path} lacks columns {missing}")
    return spark.read.schema(STORED_SCHEMA).parquet(current).select(*STORED_COLUMNS)


def write_deal_table(deals: DataFrame, path: str, applied: DataFrame | None = None) -> None:
    """Replace the table at ``path`` with exactly ``deals``, partitioned by year.

    The rows go to a new snapshot, so ``deals`` may be read from the table itself. Rows are
    rebalanced by year first so that each year is written by a few full-size files rather than
    one small file per task and year; a year too large for one task is split. ``applied``
    (batch_id) records the batches these rows include; it counts once the snapshot is complete.
    """
    spark = deals.sparkSession
    numbers = [int(n.rsplit("-", 1)[1]) for n in _entries(spark, path) if n.startswith((SNAPSHOT, APPLIED))]
    number = f"{max(numbers, default=0) + 1:010d}"
    if applied is not None:
        applied.select("batch_id").write.parquet(f"{path}/{APPLIED}{number}")
    (
        deals.select(*STORED_COLUMNS)
        .hint("rebalance", "announced_year")
        .write.partitionBy("announced_year")
        .parquet(f"{path}/{SNAPSHOT}{number}")
    )


def applied_batches(spark: SparkSession, path: str) -> DataFrame:
    """(batch_id) of the batches that the current contents of the table include."""
    current = current_snapshot(spark, path)
    if current not in (None, path):
        log = f"{path}/{APPLIED}{current.rsplit(SNAPSHOT, 1)[1]}"
        if _exists(spark, log):
            return spark.read.schema("batch_id bigint").parquet(log)
    return spark.createDataFrame([], "batch_id bigint")


def ensure_deal_table(
    spark: SparkSession, path: str, load: Callable[[], object]
) -> DataFrame:
    """The stored table at ``path``, running ``load`` first only if no complete table exists.

    The result is persisted so that the queries of one session share one scan.
    """
    if not table_is_complete(spark, path):
        load()
    return read_deal_table(spark, path).persist()


class SharedDealTable:
    """One loaded copy of the stored table for many queries, replaced after each load."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self.deals = read_deal_table(spark, path).persist()

    def refresh(self, path: str | None = None) -> DataFrame:
        """Releases the loaded copy and loads what the table holds now; ``path`` names its new place if it moved."""
        self.release()
        self._path = path or self._path
        self.deals = read_deal_table(self._spark, self._path).persist()
        return self.deals

    def release(self) -> None:
        self.deals.unpersist()
