"""Insert-only merges into a table bucketed by its key.

A merge has to compare each batch with every stored key.  In a plain table
those keys are shuffled for every batch.  In buckets they already lie where
the join needs them, so only the batch moves, however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def create_bucketed(rows: DataFrame, table: str, path: str, key: str, buckets: int) -> None:
    """Store ``rows`` at ``path`` in buckets of ``key``, registered as ``table``."""
    _writer(rows.repartition(buckets, key), key, buckets).option("path", path).saveAsTable(table)


def _writer(rows: DataFrame, key: str, buckets: int):
    return rows.write.format("parquet").bucketBy(buckets, key).sortBy(key)


def bucket_count(spark: SparkSession, table: str) -> int:
    """Number of buckets that the catalog records for a table."""
    facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE FORMATTED {table}").collect()}
    return int(facts["Num Buckets"])


def unseen(batch: DataFrame, table: DataFrame, key: str, buckets: int) -> DataFrame:
    """Rows of ``batch`` whose key the table lacks; only the batch is moved.

    Spark would push an anti join below the repartitioning, and then deal the
    stored keys out anew.  An outer join stays above it.  The merge hint keeps
    Spark from copying a small table's keys to all workers.
    """
    stored = table.select(key, F.lit(True).alias("is_stored")).hint("merge")
    return batch.repartition(buckets, key).join(stored, key, "left").where("is_stored is null").drop("is_stored")


def append_unseen(spark: SparkSession, batch: DataFrame, table: str, key: str) -> None:
    """Append the rows whose key is new, as further files of the same buckets; no stored file changes.

    ``batch`` has one row per key.  Doing it again adds nothing.
    """
    buckets, stored = bucket_count(spark, table), spark.table(table)
    rows = unseen(batch, stored, key, buckets).select(*stored.columns)
    _writer(rows, key, buckets).mode("append").saveAsTable(table)


def moved_bytes(rows: DataFrame) -> int:
    """Run a query and return the bytes its shuffles and broadcasts moved between workers."""
    run = rows.agg(F.bit_xor(F.xxhash64(*rows.columns)))
    run.collect()

    def total(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return total(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return total(node.plan())
        own = node.metrics().apply("dataSize").value() if kind.endswith("ExchangeExec") and node.metrics().contains("dataSize") else 0
        children = node.children()
        return own + sum(total(children.apply(i)) for i in range(children.size()))

    return total(run._jdf.queryExecution().executedPlan())
