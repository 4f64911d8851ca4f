"""Every job with reference SQL returns the same rows as DuckDB does."""

import pytest

from hubpulse import jobs
from hubpulse.jobs_sql import reference_sql

from tests import frames

CASES = sorted(n for n in reference_sql() if hasattr(jobs, n))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return frames.duck(folder)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, folder, con, name):
    cols, got = frames.spark_rows(getattr(jobs, name)(spark, folder))
    want_cols, want = frames.duck_rows(con, reference_sql()[name])
    assert cols == want_cols
    assert got == want, frames.diff(got, want)


def test_ordered_reports_keep_their_order(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.language_share_report(spark, folder).collect()
    keys = [(r.event_date, -r.events, r.language) for r in rows]
    assert keys == sorted(keys)
    types = [r.event_type for r in jobs.audit_event_types(spark, folder).collect()]
    assert types == sorted(types, key=lambda s: s.encode())
