"""Keyed Parquet tables: partitioned writes, upserts and publishes that readers never see half done.

Every write goes to a fresh folder inside the table. A small list beside these
folders then names the ones that make up the table, one per month. Readers
follow the newest whole list, so an unfinished write is simply never read, and
a result taken before a load stays readable after it. An upsert rewrites only
the months that its batch touches; the new list keeps the others' folders.

Where months are large, a new table can split each by a hash of one column
into as many buckets as ``spark.ledgerline.table.buckets`` says. An upsert then
rewrites only the buckets of a month that its batch touches. A table keeps the
number it was made with.

Two jobs that write one table at a time both create the next list. The second
one is refused, has changed nothing, and can run again.

Folders that no list names any more are left in place, as results may still
read them. ``current_folders`` tells which ones are in use.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators.dedupe import latest_per_key
from ledgerline.session import checkpoint_dir

LISTS = "_lists"
WRITE = "_write"
BUCKET = "_bucket"
SHARE = "_share"
BUCKETS_CONF = "spark.ledgerline.table.buckets"
# Where a key has one month, a month's rows are dealt out to so many tasks at most.
MONTH_SHARES = 16


class TableBusyError(RuntimeError):
    """A load was refused because another job has just written the table."""


# --- file system -----------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file; fails when there is one."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


# --- which folders make up a table -------------------------------------------

def _newest_list(spark: SparkSession, table: str) -> tuple[int, dict | None]:
    """Number of the last list, whole or not, and the newest whole one."""
    names = _names(spark, f"{table}/{LISTS}")
    for name in reversed(names):
        try:
            return int(names[-1]), json.loads(_read_text(spark, f"{table}/{LISTS}/{name}"))
        except json.JSONDecodeError:
            continue  # its writer stopped on the way
    return int(names[-1]) if names else 0, None


def current_folders(spark: SparkSession, table: str) -> list[str]:
    """The folders, relative to the table, that hold its present rows."""
    found = _newest_list(spark, table)[1]
    return found["folders"] if found else []


def table_exists(spark: SparkSession, path: str) -> bool:
    """There is a finished table at ``path``, or a plain folder of appended rows."""
    if path_exists(spark, f"{path}/{LISTS}"):
        return _newest_list(spark, path)[1] is not None
    return path_exists(spark, path)


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table as it is now; later writes don't change the result."""
    found = _newest_list(spark, path)[1]
    if found is None:
        return spark.read.parquet(path)
    return _read_folders(spark, path, found, found["folders"])


def _read_folders(spark: SparkSession, path: str, state: dict, folders: Sequence[str]) -> DataFrame:
    schema = StructType.fromJson(state["schema"])
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{folder}" for folder in folders])
    return rows.select(*[f"`{name}`" for name in schema.names])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context at the session's shared checkpoint folder when it names one."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    shared = checkpoint_dir(spark)
    if not shared:
        raise RuntimeError("spark.checkpoint.dir is not set; keyed upserts need a shared checkpoint folder")
    sc.setCheckpointDir(shared)


# --- writes ------------------------------------------------------------------

def write_partitioned(df: DataFrame, path: str, partition_col: str, sort_cols: Sequence[str] = (), *further: str) -> None:
    """Write ``df`` partitioned by ``partition_col`` with files sorted by key.

    Range partitioning on (month, key) gives each task one or two months and a
    contiguous key range, so a month is split over many tasks and files
    instead of landing in one task. ``further`` columns partition each month.
    """
    order = [partition_col, *further, *sort_cols]
    (df.repartitionByRange(*[F.col(c) for c in order])
       .sortWithinPartitions(*order)
       .write.partitionBy(partition_col, *further).parquet(path))


def lay_out_latest(df: DataFrame, key: Sequence[str], order: Sequence[Column], parts: Sequence[str],
                   sift: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The first row per ``key`` under ``order``, laid out for files by ``parts`` that are sorted by key.

    ``parts`` must follow from the key. Rows are dealt out by them and a hash of
    the key, which brings the rows of a key together and lays out the files as
    well: ``df`` is read once, and its rows are moved and sorted once. ``sift``
    picks the rows that count, after they were dealt out.
    """
    dealt = df.withColumn(SHARE, F.pmod(F.xxhash64(*key), F.lit(MONTH_SHARES))).repartition(*parts, SHARE)
    dealt = sift(dealt) if sift else dealt
    return latest_per_key(dealt, [*parts, *key, SHARE], order).drop(SHARE).sortWithinPartitions(*parts, *key)


def _month_folder(partition_col: str, month: int | None) -> str:
    return f"{partition_col}={'__HIVE_DEFAULT_PARTITION__' if month is None else month}"


def _month_in(folder: str) -> int | None:
    """The month of a folder ``_write=../<partition column>=<month>``."""
    month = folder.split("/")[1].partition("=")[2]
    return int(month) if month.isdigit() else None


def _nulls_first(month: int | None) -> tuple:
    return month is not None, month


def _in_months(folder: str, partition_col: str, months: Sequence[int | None]) -> bool:
    return folder.split("/")[1] in {_month_folder(partition_col, month) for month in months}


def _bucket_of(buckets: dict) -> Column:
    return F.pmod(F.xxhash64(buckets["column"]), F.lit(buckets["number"])).cast("int")


def _write_next(spark: SparkSession, table: str, df: DataFrame, partition_col: str | None, sort_cols: Sequence[str],
                last: int, kept: Sequence[str], buckets: dict | None = None,
                latest: tuple[Sequence[str], Sequence[Column]] | None = None,
                sift: Callable[[DataFrame], DataFrame] | None = None) -> list[str]:
    """Write ``df`` to a fresh folder, then list it with the ``kept`` folders as the table's state after ``last``.

    ``latest`` gives key and order where only the first row per key is to be
    written; a table without any such row is not begun. Returns the folders written.
    """
    fresh = f"{WRITE}={uuid.uuid4().hex[:12]}"
    fs, lists = _fs(spark, f"{table}/{LISTS}")
    fs.mkdirs(lists)
    schema = df.schema.jsonValue()
    if partition_col:
        rows, further = (df.withColumn(BUCKET, _bucket_of(buckets)), [BUCKET]) if buckets else (df, [])
        if latest:
            parts = [partition_col, *further]
            laid = lay_out_latest(rows, *latest, parts, sift)
            schema = laid.drop(BUCKET).schema.jsonValue()
            laid.write.partitionBy(*parts).parquet(f"{table}/{fresh}")
        else:
            write_partitioned(rows, f"{table}/{fresh}", partition_col, sort_cols, *further)
        written = [f"{fresh}/{name}" for name in _names(spark, f"{table}/{fresh}") if name.startswith(f"{partition_col}=")]
        if buckets:
            written = [f"{month}/{name}" for month in written for name in _names(spark, f"{table}/{month}") if name.startswith(f"{BUCKET}=")]
    else:
        df.write.parquet(f"{table}/{fresh}")
        written = [fresh]
    if latest and not kept and not written:
        return []
    state = {"schema": schema, "folders": sorted([*kept, *written]), "buckets": buckets}
    try:
        _create_text(spark, f"{table}/{LISTS}/{last + 1:010d}", json.dumps(state))
    except Exception as refused:
        raise TableBusyError(f"{table} was written by another job in the meantime") from refused
    return written


def upsert_by_key(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: Sequence[str | Column],
    order: Sequence[Column],
    partition_col: str,
    sort_cols: Sequence[str] = (),
    months: Sequence[int] | None = None,
    bucket_by: str | None = None,
    one_month_per_key: bool = False,
    sift: Callable[[DataFrame], DataFrame] | None = None,
) -> list:
    """Merge ``batch`` into the keyed table at ``path``; returns the months written.

    The first row per key under ``order`` wins over both stored and new rows,
    so repeating a batch (a replayed stream batch, a rerun load) changes
    nothing. Only months present in the batch are rewritten; ``months`` names
    them where the caller knows them already. An empty batch writes nothing.
    ``bucket_by`` is the column, part of the key, that splits the months of a
    new table where the session asks for buckets. With ``one_month_per_key`` the
    month follows from the key, all named columns: rows are then moved and
    sorted once, and the files are sorted by key. A new table can then be given
    more than it is to hold: ``sift`` drops the other rows and columns, and may
    observe them, in the tasks that write the files.
    """
    last, state = _newest_list(spark, path)
    number = int(spark.conf.get(BUCKETS_CONF, "1"))
    buckets = state.get("buckets") if state else {"column": bucket_by, "number": number} if bucket_by and number > 1 else None
    if state is None and one_month_per_key:
        # Nothing stored has to be merged, so the months are known from the folders written.
        folders = _write_next(spark, path, batch, partition_col, (), last, [], buckets, latest=(key, order), sift=sift)
        return sorted({_month_in(folder) for folder in folders}, key=_nulls_first)
    batch = sift(batch) if sift else batch
    if buckets:
        # at most one small pair per bucket and month
        pairs = batch.select(partition_col, _bucket_of(buckets)).distinct().collect()
        months = list({month for month, _ in pairs})
        touched = {f"{_month_folder(partition_col, month)}/{BUCKET}={bucket}" for month, bucket in pairs}
    elif months is None:
        # the touched months: one small value per month, bounded by the calendar
        months = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not months:
        return []
    if not buckets:
        touched = {_month_folder(partition_col, month) for month in months}
    kept = []
    if state:
        replaced = [folder for folder in state["folders"] if folder.partition("/")[2] in touched]
        stored = _read_folders(spark, path, state, replaced)
        batch = stored.unionByName(batch.select(*stored.columns))
        kept = [folder for folder in state["folders"] if folder not in replaced]
    if one_month_per_key:
        _write_next(spark, path, batch, partition_col, (), last, kept, buckets, latest=(key, order))
    else:
        _write_next(spark, path, latest_per_key(batch, key, order), partition_col, sort_cols, last, kept, buckets)
    return sorted(months, key=_nulls_first)


def replace_months(spark: SparkSession, path: str, df: DataFrame, partition_col: str, months: Sequence[int],
                   sort_cols: Sequence[str] = ()) -> None:
    """Give ``months`` of the table at ``path`` the rows of ``df``, all at once; other months stay.

    A month without rows is removed. ``df`` holds rows of these months only.
    """
    last, state = _newest_list(spark, path)
    kept = [folder for folder in (state["folders"] if state else []) if not _in_months(folder, partition_col, months)]
    _write_next(spark, path, df, partition_col, sort_cols, last, kept, state.get("buckets") if state else None)


def publish_table(spark: SparkSession, df: DataFrame, target: str, partition_col: str | None = None,
                  sort_cols: Sequence[str] = ()) -> None:
    """Fully replace the table at ``target``; ``df`` may read the table it replaces."""
    last, _ = _newest_list(spark, target)
    _write_next(spark, target, df, partition_col, sort_cols, last, [])


def append_rows(df: DataFrame, path: str, partition_col: str | None = None) -> int:
    """Append to a folder of rows that are never rewritten; returns their number, counted while writing."""
    written = Observation()
    w = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if partition_col:
        w = w.partitionBy(partition_col)
    w.parquet(path)
    return written.get["rows"]
