"""Generic operators: type 2 history and smallest majority."""

import datetime as dt
import random

from hypothesis import given, settings, strategies as st

from hubpulse.operators.concentration import smallest_majority
from hubpulse.schemas import DIM_REPO

T0 = dt.datetime(2026, 1, 1)
SNAP_DDL = ("repo_id bigint, repo_name string, owner string, observed_at timestamp, "
            "first_seen_ts timestamp, language string")


def _t(d):
    return dt.datetime(2026, 7, d, tzinfo=dt.timezone.utc)


def _versions(spark, rows):
    return spark.createDataFrame(rows, DIM_REPO)


def _current(spark):
    return _versions(spark, [
        (11, 1, "a/one", "a", "Go", T0, None, True),
        (12, 2, "b/two", "b", None, T0, None, True),
        (13, 3, "c/three", "c", "C", T0, None, True),
        (14, 4, "d/four", "d", "D", T0, None, True),
        (15, 5, "e/five", "e", "E", T0, None, True),
        (10, 5, "e/older", "e", "E", dt.datetime(2025, 1, 1), T0, False),
    ])


def _brute_majority(counts):
    total = sum(counts)
    run, k = 0, 0
    for c in sorted(counts, reverse=True):
        run += c
        k += 1
        if 2 * run >= total:
            return k
    return None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=1, max_value=12), min_size=1, max_size=15),
                min_size=1, max_size=6))
def test_smallest_majority_matches_brute_force(spark, groups):
    rows = [(g, m, c) for g, counts in enumerate(groups) for m, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "g int, m int, c long")
    got = {r.g: (r.total, r.members, r.k, r.top_share) for r in smallest_majority(df, "g", "c").collect()}
    for g, counts in enumerate(groups):
        assert got[g][:3] == (sum(counts), len(counts), _brute_majority(counts))
        assert abs(got[g][3] - max(counts) / sum(counts)) < 1e-12


def test_smallest_majority_hot_group(spark):
    # One group holds most members; the histogram keeps its window small.
    rnd = random.Random(7)
    counts = [rnd.randint(1, 50) for _ in range(5000)]
    rows = [(0, i, c) for i, c in enumerate(counts)] + [(1, 0, 3)]
    df = spark.createDataFrame(rows, "g int, m int, c long")
    got = {r.g: r.k for r in smallest_majority(df, "g", "c").collect()}
    assert got == {0: _brute_majority(counts), 1: 1}
