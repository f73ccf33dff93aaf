"""Every job stated in SQL returns the rows its SQL states."""

import pytest

from ridelake import jobs
from ridelake.job_sql import BY_JOB
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

ROUNDED = {"avg_total_by_month", "avg_passengers_by_hour", "avg_passengers_by_month_hour",
           "monthly_totals_from_arrivals", "monthly_totals_history", "publish_recurated_months", "repair_missed_landings"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_job_sql(spark, name, scale):
    folder = f"{data_root()}/{scale}"
    result = getattr(jobs, name)(spark, folder)
    names, expected = duckdb_rows(folder, BY_JOB[name])
    assert result.columns == names
    assert_same_rows(result.collect(), expected, money_tol=0.01 if name in ROUNDED else 0.0)
