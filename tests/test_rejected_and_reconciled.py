"""Lines that fail, and pages whose log and lines disagree."""

import pytest

from tests.compare import assert_same
from tripstar.plans import feed_audit, quarantine
from tripstar.plans import trips as tp
from tripstar.sources.tables import FEED_FETCHES, read_table

JOBS = [
    (quarantine.quarantine_rejected_lines, quarantine.QUARANTINE_REJECTED_LINES_SQL),
    (feed_audit.landing_reconciliation, feed_audit.LANDING_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_duckdb_sql(spark, request, folder, job, sql):
    folder = request.getfixturevalue(folder)
    assert_same(job(spark, folder), sql, folder)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_rejected_and_kept_lines_are_all_distinct_lines(spark, request, scratch, folder):
    folder = request.getfixturevalue(folder)
    quarantine.quarantine_rejected_lines(spark, folder, scratch + "/rejected")
    stored = spark.read.parquet(scratch + "/rejected")
    for name, table in quarantine.FORMATS.items():
        raw = read_table(spark, folder, table)
        assert set(raw.columns) < set(stored.columns)
        kept = tp.feed_kept_trips(spark, folder, table).count()
        assert stored.where(stored.feed_format == name).count() + kept == raw.distinct().count()


def test_each_page_status(spark):
    """Invented pages: 1 landed once, 2 twice, 3 twice but one line only once, 4 unlogged, 5 without lines, 6 never got."""
    requests = [(1, "ok", 100), (1, "timeout", None), (2, "ok", 60), (2, "ok", None), (3, "ok", 40), (3, "ok", 40), (5, "ok", 9), (6, "http_error", 7)]
    rows = [(i, 1, page, "url", 1, None, None, outcome, None, size, None) for i, (page, outcome, size) in enumerate(requests)]
    lines = [(1, 10), (1, 11), (2, 20), (2, 20), (3, 30), (3, 30), (3, 31), (4, 40)]
    found = feed_audit.reconcile_pages(spark.createDataFrame(rows, FEED_FETCHES), spark.createDataFrame(lines, "page_id long, record_id long"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 2, 2, 50.0, "complete"), (2, 2, 2, 1, 30.0, "complete"), (3, 2, 3, 2, 80 / 3, "uneven"),
        (4, 0, 1, 1, None, "not_logged"), (5, 1, 0, 0, None, "no_lines"), (6, 0, 0, 0, None, "not_landed"),
    ]
