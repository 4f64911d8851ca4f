"""First-arrival selection against a brute-force pick, on random batches
(generated rows, made up for the test)."""

import datetime as dt

from hypothesis import given, settings, strategies as st

from hubpulse.plans import refine
from hubpulse.schemas import SILVER

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 7, 1, tzinfo=UTC)

row = st.tuples(
    st.sampled_from(["1", "2", "3", ""]),                       # event id
    st.sampled_from([None, "PushEvent", "WatchEvent"]),         # type
    st.integers(0, 2),                                          # ingest hour
    st.sampled_from(["d/2026-07-01-10.json.gz", "d/2026-07-01-2.json.gz", "replay/x.json.gz"]),
    st.sampled_from([None, "a", "b"]),                          # action
)


def _none_first(v):
    return (v is not None, v if v is not None else "")


@settings(max_examples=20, deadline=None)
@given(st.lists(row, min_size=1, max_size=25))
def test_first_arrival_matches_brute_force(spark, rows):
    full = []
    for eid, typ, hour, f, action in rows:
        ts = BASE + dt.timedelta(hours=hour)
        full.append((eid, typ, BASE, BASE.date(), 0, 1, "x", False, 9, "o/r", None, None, action, None,
                     "{}", f, ts))
    df = spark.createDataFrame(full, SILVER)
    got = {r.event_id: (r._ingest_ts, r._ingest_file, r.event_type, r.action)
           for r in refine.first_arrivals(df).collect()}
    want = {}
    for r in sorted(full, key=lambda r: (r[16], r[15], _none_first(r[1]), _none_first(r[12]))):
        want.setdefault(r[0], (r[16].replace(tzinfo=None), r[15], r[1], r[12]))
    assert got == want
