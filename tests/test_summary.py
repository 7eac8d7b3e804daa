import os

import pytest
from pyspark.sql import functions as F

from lendscope.operators import summary as SU
from lendscope.plans import summary as PS
from lendscope.plans.scoring import scored_loans
from lendscope.plans.status import refresh_loans
from lendscope.sources.tables import read_stored, read_table, replace_table
from tests.oracle import _close, assert_same, duck, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_refresh_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(PS.stored_report_refresh(spark, data_dir), duck(data_dir), PS.STORED_REPORT_REFRESH_SQL)


def _rows(df):
    return sorted(spark_rows(df), key=lambda row: [str(x) for x in row if not isinstance(x, float)])


def _same(a, b):
    a, b = _rows(a), _rows(b)
    assert len(a) == len(b) and all(_close(x, y, 1e-9, 0.011) for x, y in zip(a, b))


@pytest.fixture(scope="module")
def scored(spark, sf0001, tmp_path_factory):
    return replace_table(scored_loans(spark, sf0001), str(tmp_path_factory.mktemp("summary") / "scored"))


def test_deliveries_in_any_order_give_the_same_summary(spark, sf0001, scored, tmp_path):
    messages = read_table(spark, sf0001, "status_updates")
    direct = SU.summarise(refresh_loans(spark, scored, messages, str(tmp_path / "direct")).join(
        scored.select("loan_id", "expected_loss").distinct(), "loan_id")).select(*SU.KEYS, *SU.MEASURES)
    part = F.pmod(F.xxhash64("loan_id", "as_of"), F.lit(3))
    path = str(tmp_path / "summary")
    known = scored.where("loan_id % 2 = 0")
    PS.start_summary(known, path)
    for i in (2, 0):  # some of these messages are for loans that come later
        PS.apply_messages(known, messages.where(part == i), path)
    PS.add_loans(scored.where("loan_id % 2 = 1"), path)
    for i in (1, 0, 1):
        found = PS.apply_messages(scored, messages.where(part == i), path)
    _same(found.select(*SU.KEYS, *SU.MEASURES), direct)


def test_reports_equal_those_of_the_loans(spark, sf0001, scored, tmp_path):
    names = read_table(spark, sf0001, "sector_names")
    PS.start_summary(scored, str(tmp_path / "summary"))
    found = PS.write_reports(spark, str(tmp_path / "summary"), names, str(tmp_path / "reports"))
    for name, report in SU.reports_of(scored, names).items():
        _same(found[name], report)
        _same(read_stored(spark, os.path.join(tmp_path, "reports", name)), report)


def test_missing_summary_is_an_error(spark, scored, tmp_path):
    with pytest.raises(FileNotFoundError):
        PS.add_loans(scored, str(tmp_path / "none"))
