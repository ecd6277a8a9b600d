"""Every report with reference SQL returns the same rows as that SQL, on the regular tables
and on the small table with nulls, repeated rows and repeated keys."""

import pytest

from questlog import jobs
from questlog.operators.sql import available, reference_sql

from compare import assert_same_rows

# The day-by-day load replays every landing day as its own merge; it is checked against a
# brute-force count on built rows in test_loads.py instead of on the full tables here.
REPORTS = [name for name in available() if name != "merge_report_by_day"]


@pytest.mark.parametrize("name", REPORTS)
def test_matches_reference_sql(spark, sf01, name):
    assert_same_rows(getattr(jobs, name)(spark, sf01), sf01, reference_sql(name))


@pytest.mark.parametrize("name", REPORTS)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, reference_sql(name))
