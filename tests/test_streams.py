"""Incremental bronze ingest and the replay-safe silver refine."""

import datetime as dt
import gzip
import json
import os
from hubpulse.sinks.tables import read_stored

AS_OF = "2026-07-13T00:00:00Z"


def _rec(i, created="2026-07-01T00:10:00Z", repo=1, **extra):
    # Invented archive records for the test.
    r = {"id": str(i) if i is not None else None, "type": "PushEvent",
         "actor": {"id": 5, "login": "dev"}, "repo": {"id": repo, "name": "o/r"},
         "payload": json.dumps({"size": 1}), "created_at": created}
    r.update(extra)
    return {k: v for k, v in r.items() if v is not None}


def _write(root, rel, records, gz=True):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(json.dumps(r) + "\n" for r in records)
    if gz:
        with gzip.open(path, "wt") as f:
            f.write(data)
    else:
        with open(path, "w") as f:
            f.write(data)


def _envelope(schema):
    from pyspark.sql import types as T
    return T.StructType([f for f in schema.fields if not f.name.startswith("_") and f.name != "source_file"])


def _bronze_table(spark, path, rows):
    ddl = ("id string, type string, actor struct<id:bigint,login:string>, repo struct<id:bigint,name:string>, "
           "payload string, created_at string, _ingest_file string, _ingest_ts timestamp")
    spark.createDataFrame(rows, ddl).write.mode("append").parquet(path)


def test_pruned_lookup_reads_only_batch_days(spark, scratch):
    from hubpulse.operators.keyed import insert_unseen
    from hubpulse.sinks.tables import append_enforced
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("d", T.DateType())])
    stored = [(str(i), dt.date(2026, 6, 1 + i % 20)) for i in range(200)]
    append_enforced(spark, spark.createDataFrame(stored, schema), f"{scratch}/s", schema, ["d"])
    table = read_stored(spark, f"{scratch}/s", schema)
    batch = spark.createDataFrame([("1", dt.date(2026, 6, 2)), ("999", dt.date(2026, 6, 2))], schema)
    out = insert_unseen(batch, table, "k", within="d")
    assert [r.k for r in out.collect()] == ["999"]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(d" in plan and "d#" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "IN (2026-06-02)" in plan or "2026-06-02" in plan.split("PartitionFilters: [")[1].split("], ")[0]
