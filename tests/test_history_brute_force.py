"""Repository history after the snapshot runs, against a plain-Python merge."""

import pandas as pd
import pytest

from hubpulse import jobs


def _py(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def brute_force(versions: pd.DataFrame, snapshots: pd.DataFrame) -> list[tuple]:
    rows = [dict((k, _py(v)) for k, v in r.items()) for r in versions.to_dict("records")]
    for run in sorted(snapshots["run_id"].unique()):
        snap = snapshots[snapshots["run_id"] == run].drop_duplicates(["repo_id"])
        current = {r["repo_id"]: r for r in rows if r["is_current"]}
        for s in snap.to_dict("records"):
            s = {k: _py(v) for k, v in s.items()}
            cur = current.get(s["repo_id"])
            if cur is None:
                if s["repo_name"] is not None:
                    rows.append(dict(repo_sk=None, repo_id=s["repo_id"], repo_name=s["repo_name"],
                                     owner=s["owner"], language=s["language"],
                                     effective_from=s["first_seen_ts"], effective_to=None, is_current=True))
            elif s["repo_name"] is None:
                continue
            elif s["repo_name"] != cur["repo_name"]:
                cur["effective_to"], cur["is_current"] = s["observed_at"], False
                rows.append(dict(repo_sk=None, repo_id=s["repo_id"], repo_name=s["repo_name"],
                                 owner=s["owner"], language=s["language"],
                                 effective_from=s["observed_at"], effective_to=None, is_current=True))
            elif s["language"] is not None and s["language"] != cur["language"]:
                cur["language"] = s["language"]
    cols = ["repo_id", "repo_name", "owner", "language", "effective_from", "effective_to", "is_current"]
    return sorted((tuple(_norm(r[c]) for c in cols) for r in rows), key=repr)


def _norm(v):
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_brute_force(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    versions = pd.read_parquet(f"{folder}/repo_versions.parquet")
    snapshots = pd.read_parquet(f"{folder}/repo_snapshots.parquet")
    want = brute_force(versions, snapshots)
    got_rows = jobs.dim_repo_history(spark, folder).collect()
    got = sorted(((r.repo_id, r.repo_name, r.owner, r.language, r.effective_from, r.effective_to,
                   r.is_current) for r in got_rows), key=repr)
    assert got == want
    stored_keys = set(versions["repo_sk"])
    assert len({r.repo_sk for r in got_rows}) == len(got_rows)
    assert stored_keys <= {r.repo_sk for r in got_rows}


def test_colliding_keys_are_told_apart(spark, scratch):
    """A stored version holds the very key that a new version hashes to."""
    import datetime as dt

    from pyspark.sql import functions as F

    from hubpulse.pipeline import merge_repo_snapshot
    from hubpulse.schemas import DIM_REPO
    from hubpulse.sinks.tables import read_stored
    seen = dt.datetime(2026, 7, 1)
    snapshot = spark.createDataFrame([(7, "o/a", "o", dt.datetime(2026, 7, 2), seen, "Go")],
                                     "repo_id bigint, repo_name string, owner string, observed_at timestamp, "
                                     "first_seen_ts timestamp, language string")
    taken = snapshot.select(F.xxhash64("repo_id", "repo_name", "first_seen_ts")).first()[0]
    stored = spark.createDataFrame([(taken, 8, "o/b", "o", None, dt.datetime(2026, 8, 1), None, True)], DIM_REPO)
    keys = []
    for name in ("one", "two"):
        path = f"{scratch}/{name}"
        stored.write.parquet(path)
        for _ in ("first run", "again"):
            merge_repo_snapshot(spark, path, snapshot)
            keys.append({r.repo_id: r.repo_sk for r in read_stored(spark, path, DIM_REPO).collect()})
    assert keys[0][8] == taken and keys[0][7] != taken
    assert keys == [keys[0]] * 4
