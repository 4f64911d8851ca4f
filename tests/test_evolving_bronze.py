"""The evolving bronze table: new nested fields, changed types, damaged lines, the drift report."""

import datetime as dt
import json
from collections import Counter, defaultdict

from hubpulse import evolving_bronze as bronze

SCHEMA = "line_id long, file_path string, landed_ts timestamp, line string"


def _lines(spark, days):
    """Lines of made-up records, one list per day from 1 April."""
    rows = [(d, t) for d, texts in enumerate(days) for t in texts]
    return spark.createDataFrame([(i, f"f{d}", dt.datetime(2026, 4, 1 + d, 12), t if isinstance(t, str) else json.dumps(t))
                                  for i, (d, t) in enumerate(rows)], SCHEMA)


def test_new_and_changed_fields(spark, scratch):
    days = [
        [{"id": 1, "actor": '{"id": 5}', "payload": {"a": 1}, "n": 3}, '{"id": 2, "act', "  "],
        [{"id": "3", "actor": {"id": 5}, "payload": "{}", "n": 2.5}],
        [{"id": "4", "actor": {"id": "x", "kind": "bot"}, "Actor": True, "export": {"writer": {"build": 7}}, "n": None}],
    ]
    table = f"{scratch}/raw"
    bronze.ingest_by_day(spark, _lines(spark, days), table)
    first = bronze.read_evolving(spark, table)
    rows = {r.line_id: r.asDict(recursive=True) for r in first.collect()}
    assert set(rows) == {0, 1, 3, 4}
    assert rows[1]["_corrupt_record"] == '{"id": 2, "act' and rows[1]["id"] is None
    assert [rows[i]["id"] for i in (0, 3, 4)] == ["1", "3", "4"]
    assert json.loads(rows[0]["payload"]) == {"a": 1} and rows[3]["payload"] == "{}"
    assert rows[0]["actor"] == '{"id": 5}' and rows[0]["actor__object"] is None and rows[0]["export"] is None
    assert rows[3]["actor"] is None and rows[3]["actor__object"] == {"id": 5, "id__string": None, "kind": None}
    assert rows[4]["actor__object"] == {"id": None, "id__string": "x", "kind": "bot"}
    assert rows[4]["Actor__boolean"] is True and rows[4]["export"] == {"writer": {"build": 7}}
    assert [rows[i]["n"] for i in (0, 3, 4)] == [3, None, None] and rows[3]["n__fraction"] == "2.5"
    # The same days again change nothing.
    bronze.ingest_by_day(spark, _lines(spark, days), table)
    again = bronze.read_evolving(spark, table)
    assert again.schema == first.schema and {r.line_id: r.asDict(recursive=True) for r in again.collect()} == rows


def _paths(record, above=()):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}
    for key, value in record.items():
        if value is not None:
            yield ".".join([*above, key]), names[type(value)]
            if isinstance(value, dict) and (above or key not in ("id", "payload")):
                yield from _paths(value, (*above, key))


def test_drift_report_equals_plain_reading(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.01/archive_lines.parquet")
    bronze.ingest_by_day(spark, lines, f"{scratch}/raw")
    counts, days = Counter(), defaultdict(set)
    for r in lines.collect():
        try:
            record = json.loads(r.line)
        except ValueError:
            continue
        for field in _paths(record) if isinstance(record, dict) else ():
            counts[field] += 1
            days[field].add(r.landed_ts.date())
    got = {(r.field_path, r.json_type): (r.records, r.first_day, r.last_day)
           for r in bronze.drift_report(spark, f"{scratch}/raw").collect()}
    assert got == {f: (n, min(days[f]), max(days[f])) for f, n in counts.items()}
    stored = bronze.read_evolving(spark, f"{scratch}/raw")
    assert stored.count() == sum(bool(r.line.strip()) for r in lines.collect())
    assert {"id", "payload", "actor", "actor__object", "export"} <= set(stored.columns)
