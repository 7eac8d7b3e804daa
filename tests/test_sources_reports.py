import math

import pytest
from pyspark.sql import functions as F

from lendscope.functions.dates import as_utc, utc_hour
from lendscope.operators.reports import expected_loss_matrix
from lendscope.plans import ingest as P
from lendscope.plans import reporting as RP
from lendscope.sources import csv_records
from lendscope.sources.extract import USED_COLUMNS, head_sample, scan_extract, scan_extract_csv, scan_unnumbered_csv
from lendscope.streaming.common import latest_per_key, write_batch
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_profile_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(P.extract_quality_profile(spark, data_dir), duck(data_dir), P.EXTRACT_QUALITY_PROFILE_SQL)


def test_csv_scan_binds_by_name(spark, tmp_path):
    # Made-up delivery for the test: extra and reordered columns, a doubled
    # quote, a quoted line break and a null token.
    text = (
        'Extra,LoanStatus,BorrState,loan_id,BorrName,Program,GrossApproval,NaicsCode,TermInMonths,ApprovalDate\n'
        'x,PIF,NA,1,"Smith ""Bros"" LLC",7A,"$1,000",722511,84,2021-03-05\n'
        'y,CHGOFF,ca,2,"Line\nBreak Inc",,500,23,120,3/5/2021\n'
    )
    path = tmp_path / "extract.csv"
    path.write_text(text)
    rows = {r["loan_id"]: r for r in scan_extract_csv(spark, str(path), multiline=True).collect()}
    assert rows[1]["BorrName"] == 'Smith "Bros" LLC'
    assert rows[1]["BorrState"] is None
    assert rows[1]["GrossApproval"] == "$1,000"
    assert rows[2]["BorrName"] == "Line\nBreak Inc"
    assert rows[2]["Program"] is None
    assert list(rows[2].asDict()) == ["loan_id", *USED_COLUMNS]


def _large_delivery(path, end, odd=""):
    # Made-up lines for the tests: line breaks, doubled quotes and commas inside values, and empty lines between records.
    names = ['"Two\nLines, Inc"', '"Made ""Up"""', '"\n\n"', "Plain", '""', '"a\r\nb"', '""",\n,"""', *["Plain"] * 13]
    header = "LoanStatus,BorrState,loan_id,BorrName,Program,GrossApproval,NaicsCode,TermInMonths,ApprovalDate"
    lines = [f"PIF,NA,{i},{names[i % len(names)]},7A,5,722511,84,2021-03-05" + end * (i % 50 == 0) for i in range(2_000)]
    path.write_bytes((end.join([header, *lines[:900], *([odd] if odd else []), *lines[900:]]) + end).encode())


@pytest.fixture
def small_parts(spark, monkeypatch):
    """Files count as large, and have parts of 8,000 bytes."""
    monkeypatch.setattr(csv_records, "LARGE_FILE_BYTES", 10_000)
    settings = {"spark.sql.files.maxPartitionBytes": "8000", "spark.sql.files.openCostInBytes": "100"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_large_csv_file_is_read_by_several_tasks(spark, tmp_path, small_parts, monkeypatch, end):
    path = tmp_path / "large.csv"
    _large_delivery(path, end)
    found = scan_extract_csv(spark, str(path), multiline=True)
    per_task = [row["count"] for row in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 2_000 and max(per_task) < 500
    monkeypatch.setattr(csv_records, "LARGE_FILE_BYTES", 1 << 40)
    assert sorted(found.collect(), key=repr) == sorted(scan_extract_csv(spark, str(path), multiline=True).collect(), key=repr)


def test_large_csv_file_with_stray_quotes_keeps_its_rows(spark, tmp_path, small_parts):
    path = tmp_path / "stray.csv"
    _large_delivery(path, "\n", odd='PIF,TX,5000,Pipes 12",7A,5,722511,84,2021-03-05')
    rows = {row["loan_id"]: row["BorrName"] for row in scan_extract_csv(spark, str(path), multiline=True).collect()}
    assert len(rows) == 2_001 and rows[5000] == 'Pipes 12"' and rows[1980] == "Two\nLines, Inc"


def test_large_delivery_is_loaded_in_parts(spark, tmp_path, small_parts, monkeypatch):
    path = tmp_path / "large.csv"
    _large_delivery(path, "\n")
    lines = scan_unnumbered_csv(spark, str(path), multiline=True).groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in lines) < 500
    in_parts = sorted(P.load_csv_delivery(spark, str(path), str(tmp_path / "parts")).collect())
    monkeypatch.setattr(csv_records, "LARGE_FILE_BYTES", 1 << 40)
    assert len(in_parts) == 2_000 and in_parts == sorted(P.load_csv_delivery(spark, str(path), str(tmp_path / "whole")).collect())


def test_csv_scan_missing_file_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_extract_csv(spark, str(tmp_path / "absent.csv"))


@pytest.mark.parametrize("n", [1, 37, 500, 10_000])
def test_head_sample_is_first_n_by_loan_id(spark, odd, n):
    scan = P.extract_scan(spark, odd)
    got = head_sample(scan, n)
    ids = sorted(r["loan_id"] for r in scan.select("loan_id").collect())
    got_ids = sorted(r["loan_id"] for r in got.select("loan_id").collect())
    assert got_ids == ids[:n]


def test_head_sample_keeps_small_tables_whole(spark, sf0001):
    assert P.extract_head_sample(spark, sf0001).count() == P.extract_scan(spark, sf0001).count()


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = {r["naics_sector"]: r for r in RP.approx_loan_amount_quantiles(spark, sf001).collect()}
    amounts = {}
    for r in P.loans(spark, sf001).select("naics_sector", "loan_amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    assert set(got) == set(amounts)
    for sector, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[sector]["loans"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[sector][col]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n


def test_dashboard_refresh_writes_every_dataset(spark, sf0001):
    counts = {r["dataset"]: r["row_count"] for r in RP.dashboard_report_refresh(spark, sf0001).collect()}
    assert set(counts) == set(RP.DASHBOARD_DATASETS)
    assert counts["portfolio_kpis"] == 1
    assert counts["top_el_states"] == 3
    assert counts["default_rate_matrix"] == RP.default_rate_matrix(spark, sf0001).count()


def test_matrix_is_full_grid(spark, odd):
    m = RP.default_rate_matrix(spark, odd)
    states = m.select("state").distinct().count()
    sectors = m.select("naics_sector").distinct().count()
    assert m.count() == states * sectors
    assert m.where(F.col("value").isNull()).count() == 0


@pytest.mark.parametrize("n", [100, 2000, 2700, 3500])
def test_head_sample_with_a_hot_key(spark, n):
    # Made-up extract lines: distinct numbers plus one number repeated 1500 times.
    rows = [(i,) for i in range(1, 2001)] + [(1200,)] * 1500 + [(i,) for i in range(2001, 3001)]
    df = spark.createDataFrame(rows, "loan_id bigint").repartition(5)
    got = sorted(r[0] for r in head_sample(df, n).collect())
    assert got == sorted(r[0] for r in rows)[:n]


def test_replaced_extract_is_read_anew(spark, sf0001, tmp_path):
    lines = spark.read.parquet(sf0001 + "/loan_extract.parquet").limit(25).toPandas()
    path = tmp_path / "loan_extract.parquet"
    lines.head(10).to_parquet(path)
    assert scan_extract(spark, str(tmp_path)).count() == 10
    path.unlink()
    lines.to_parquet(path)
    spark.catalog.refreshByPath(str(path))
    assert scan_extract(spark, str(tmp_path)).count() == 25


def test_matrix_takes_any_sector_code(spark):
    card = spark.createDataFrame(
        [("CA", "ab", 1.0), ("CA", "AB", 2.0), ("NY", "a`", 3.0)], "state string, naics_sector string, total_expected_loss double"
    )
    names = spark.createDataFrame([("ab", "Made-up")], "naics_sector string, industry_name string")
    cells = {(r.state, r.naics_sector): r.value for r in expected_loss_matrix(card, names).collect()}
    assert len(cells) == 6 and cells["CA", "AB"] == 2.0 and cells["NY", "a`"] == 3.0 and cells["NY", "ab"] == 0.0


def test_stream_tables_are_found_with_a_scheme(spark, tmp_path):
    table = f"file:{tmp_path}/log"
    assert latest_per_key(spark, table, ["k"], "k int, v int").count() == 0
    for batch in (0, 1):
        write_batch(spark.createDataFrame([(1, batch)], "k int, v int"), table, batch)
    assert [tuple(r) for r in latest_per_key(spark, table, ["k"], "k int, v int").collect()] == [(1, 1)]


def test_hours_are_utc_in_any_session(spark):
    rows = spark.sql("SELECT TIMESTAMP_NTZ'2026-07-01 10:45:12.5' AS t")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        found = rows.select(F.unix_seconds(utc_hour(as_utc(F.col("t"))))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == 1782900000
