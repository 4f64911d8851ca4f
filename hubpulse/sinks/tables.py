"""Writes to Parquet tables with a declared schema."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import reduce
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


class SchemaMismatch(ValueError):
    """Input rows do not fit the target table."""


class RowsOutsideRange(ValueError):
    """Input rows fall on partitions the write is not allowed to replace."""


_OUTSIDE = "rows outside the partitions to replace"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging only)."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def create_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: Sequence[str] = ()) -> None:
    """Create an empty table at ``path`` unless one exists."""
    if table_exists(spark, path):
        return
    (spark.createDataFrame([], schema).write.mode("ignore")
     .partitionBy(*partition_by).parquet(path))


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table, read with its declared schema (column order and types)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns picked by name in the table's order; extra columns dropped.

    Raises :class:`SchemaMismatch` when a column is missing or has another
    type.  Nothing is cast, so a type change never slips in silently.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    wrong = [f"{f.name}: {have[f.name].simpleString()} != {f.dataType.simpleString()}"
             for f in schema.fields if f.name in have and have[f.name] != f.dataType]
    if missing or wrong:
        raise SchemaMismatch(f"missing columns {missing}; type mismatches {wrong}")
    return df.select(*schema.fieldNames())


def check_not_null(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise before writing if any key column is NULL (reads only the keys)."""
    if not keys:
        return
    bad = df.where(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]))
    if bad.select(*keys).limit(1).count():
        raise SchemaMismatch(f"NULL in key columns {list(keys)}")


def check_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise if two rows share their key columns (reads only the keys)."""
    if df.groupBy(*keys).count().where("count > 1").limit(1).count():
        raise SchemaMismatch(f"repeated values in key columns {list(keys)}")


def clustered(df: DataFrame, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> DataFrame:
    """Lay rows out for a partitioned write.

    The REBALANCE hint shuffles rows by the partition columns so each write
    task holds few partition values (few files per task instead of one file
    per partition per task); adaptive execution splits a very large
    partition value across several tasks and merges small ones.  Rows are
    sorted within tasks, so each file covers a narrow range of ``sort_by``.
    """
    out = df.hint("rebalance", *partition_by) if partition_by else df
    keys = [*partition_by, *sort_by]
    return out.sortWithinPartitions(*keys) if keys else out


def write_partitioned(rows: DataFrame, path: str, partition_by: Sequence[str], mode: str,
                      dynamic: bool = False, sort_by: Sequence[str] = ()) -> None:
    """Write ``rows`` to a table, after any rewrite of it that was cut off.

    Finished later, such a rewrite would bring back the rows from before this write.
    """
    finish_rewrite(rows.sparkSession, path)
    writer = clustered(rows, partition_by, sort_by).write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def append_enforced(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType,
                    partition_by: Sequence[str] = (), keys: Sequence[str] = ()) -> None:
    """Create the table if absent, then append ``df`` aligned by column name.

    Missing columns, type mismatches and NULL keys raise before any write.
    """
    rows = conform(df, schema)
    check_not_null(rows, keys)
    create_table(spark, path, schema, partition_by)
    write_partitioned(rows, path, partition_by, "append")


def replace_table(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType,
                  partition_by: Sequence[str] = ()) -> None:
    """Replace a whole table with ``df``, which must not read the table itself
    (use :func:`rewrite_via_staging` for that)."""
    write_partitioned(conform(df, schema), path, partition_by, "overwrite")


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def stored_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a table's partition column, from the folder listing alone."""
    if not table_exists(spark, path):
        return []
    fs, p = _fs_path(spark, path)
    prefix = column + "="
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return [n[len(prefix):] for n in names if n.startswith(prefix)]


def read_partitions(spark: SparkSession, path: str, schema: T.StructType, column: str,
                    values: Sequence) -> DataFrame:
    """Rows of the named partitions only.

    Only the listed partition folders are listed and read, so the cost does
    not grow with the number of partitions the table holds (a plain read
    lists every partition before pruning).
    """
    present = set(stored_partitions(spark, path, column))
    wanted = [v for v in (str(_day(x)) if isinstance(x, dt.date) else str(x) for x in values) if v in present]
    if not wanted:
        return spark.createDataFrame([], schema)
    root = path.rstrip("/")
    return (spark.read.schema(schema).option("basePath", root)
            .parquet(*[f"{root}/{column}={v}" for v in wanted])
            .select(*schema.fieldNames()))


def replace_partitions(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType,
                       date_col: str, days: Sequence, sort_by: Sequence[str] = ()) -> None:
    """Replace exactly the ``days`` partitions of a date-partitioned table.

    ``days`` lists the days to replace; it is bounded by the calendar, not by
    the data.  Every old row of those days goes, including days that get no
    new row; other days stay.  A new row on a day outside ``days`` fails the
    write, and nothing is written.

    The write is a dynamic partition overwrite: Spark stages the files and
    swaps each written partition at commit, so a failed write leaves the old
    partitions in place.  The rows are computed once.  Which days got none
    shows in the folder listing: their files are still the old ones.
    """
    finish_rewrite(spark, path)
    wanted = sorted({_day(d) for d in days})
    col = F.col(date_col)
    guard = F.when(col.isin(wanted), col).otherwise(
        F.raise_error(F.concat(F.lit(f"{_OUTSIDE}: {date_col}="), F.coalesce(col.cast("string"), F.lit("NULL")))))
    rows = conform(df, schema).withColumn(date_col, guard)
    stored = {_day(v) for v in stored_partitions(spark, path, date_col)} & set(wanted)
    folders = {day: f"{path.rstrip('/')}/{date_col}={day.isoformat()}" for day in sorted(stored)}
    before = {day: _file_names(spark, folder) for day, folder in folders.items()}
    try:
        write_partitioned(rows, path, [date_col], "overwrite", dynamic=True, sort_by=sort_by)
    except Exception as exc:
        if _OUTSIDE in str(exc):
            raise RowsOutsideRange(f"input holds {date_col} values outside the days to replace") from None
        raise
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != date_col]))
    for day, folder in folders.items():
        if _file_names(spark, folder) == before[day]:
            empty.write.mode("overwrite").parquet(folder)


def _file_names(spark: SparkSession, folder: str) -> set[str]:
    fs, p = _fs_path(spark, folder)
    return {st.getPath().getName() for st in fs.listStatus(p)}


def partition_files(spark: SparkSession, path: str, column: str) -> set[tuple[str, str]]:
    """(partition value, file name) of a partitioned table's data files, from the folder listing alone."""
    return {(value, name) for value in stored_partitions(spark, path, column)
            for name in _file_names(spark, f"{path.rstrip('/')}/{column}={value}") if name.endswith(".parquet")}


def replace_date_range(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType,
                       date_col: str, start, end, sort_by: Sequence[str] = ()) -> None:
    """Replace one inclusive date range of a date-partitioned table."""
    first, last = _day(start), _day(end)
    days = [first + dt.timedelta(days=i) for i in range(max((last - first).days + 1, 0))]
    replace_partitions(spark, df, path, schema, date_col, days, sort_by)


# Ends the name of staged contents that replace only the partitions they hold.
_SOME = "-partitions"


def _pending_root(path: str) -> str:
    """Where complete new contents of a table wait, beside the table and hidden from readers."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_pending/{name}"


def _take_over(spark: SparkSession, staged: str, path: str, schema: T.StructType | None = None,
               sort_by: Sequence[str] = ()) -> None:
    """Put a complete staged content in a table's place; the staged files stay."""
    fs, p = _fs_path(spark, staged)
    folders = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    partition_by = sorted({f.partition("=")[0] for f in folders if "=" in f})
    rows = read_stored(spark, staged, schema) if schema else spark.read.parquet(staged)
    if sort_by:
        rows = rows.sortWithinPartitions(*sort_by)
    writer = rows.write.mode("overwrite")
    if staged.endswith(_SOME):
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def _waiting(spark: SparkSession, path: str) -> list[str]:
    """Complete contents that have not taken the table's place yet, oldest first."""
    fs, root = _fs_path(spark, _pending_root(path))
    if not fs.exists(root):
        return []
    found = sorted((st.getModificationTime(), str(st.getPath())) for st in fs.listStatus(root))
    return [p for _, p in found if table_exists(spark, f"{p}/_SUCCESS") and not table_exists(spark, f"{p}/_APPLIED")]


def _settle(spark: SparkSession, waiting: Sequence[str]) -> None:
    """Mark contents as done with, so that none is ever applied again."""
    for staged in waiting:
        fs, mark = _fs_path(spark, f"{staged}/_APPLIED")
        fs.create(mark, True).close()


def finish_rewrite(spark: SparkSession, path: str) -> None:
    """Complete a table rewrite that was cut off after its new content was written.

    All writes here do so first.  Call it before reading a table that
    :func:`rewrite_via_staging` maintains.
    """
    waiting = _waiting(spark, path)
    if waiting:
        log.warning("finishing the interrupted rewrite of %s", path)
        _take_over(spark, waiting[-1], path)
        _settle(spark, waiting)


def rewrite_via_staging(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType,
                        partition_by: Sequence[str] = (), sort_by: Sequence[str] = (),
                        range_by: Sequence[str] = (), whole: bool = True) -> None:
    """Replace a whole table with ``df``, which may read the table itself.

    Unless ``whole``, only the partitions that ``df`` has rows for are replaced.

    The new content is written in full beside the table, and only then takes
    its place.  If that last step fails, the content stays and
    :func:`finish_rewrite` completes it, so the table's rows are never lost.
    With ``range_by`` the rows are range-partitioned and sorted, so each file
    covers a narrow slice of those columns and min/max statistics skip files
    for selective reads.
    """
    rows = conform(df, schema)
    if range_by:
        rows = rows.repartitionByRange(*range_by)
    if sort_by:
        rows = rows.sortWithinPartitions(*sort_by)
    older = _waiting(spark, path)
    staged = f"{_pending_root(path)}/{uuid.uuid4().hex}{'' if whole else _SOME}"
    rows.write.partitionBy(*partition_by).parquet(staged)
    _settle(spark, older)
    _take_over(spark, staged, path, schema, sort_by)
    remove_own_dir(spark, staged)
