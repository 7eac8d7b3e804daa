import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendscope.operators import status_refresh as SR
from lendscope.plans.ingest import loans
from lendscope.plans.status import LOAN_STATUS_HISTORY_SQL, loan_status_history, status_refresh_upsert
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(loan_status_history(spark, data_dir), duck(data_dir), LOAN_STATUS_HISTORY_SQL)


def test_statuses_as_of_a_moment(spark, sf0001):
    history, rows = loan_status_history(spark, sf0001), loans(spark, sf0001)
    latest = SR.statuses_as_of(rows, history, F.lit(dt.datetime(2100, 1, 1)).cast("timestamp_ntz"))
    columns = ["loan_id", "status"]
    refreshed = status_refresh_upsert(spark, sf0001).join(history.where("valid_from IS NOT NULL").select("loan_id").distinct(), "loan_id")
    assert refreshed.select(columns).exceptAll(latest.select(columns)).isEmpty()
    first = SR.statuses_as_of(rows, history, F.lit(dt.datetime(2000, 1, 1)).cast("timestamp_ntz"))
    starts = history.where("valid_from IS NULL")
    assert first.count() == rows.count() and starts.count() == rows.select("loan_id").distinct().count()
    assert first.select(columns).distinct().exceptAll(starts.select(columns)).isEmpty()
