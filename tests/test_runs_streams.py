import os
import tempfile

from lendscope.operators.scorecard import SCORECARD_COLUMNS
from lendscope.plans import ingest as P
from lendscope.plans import runs as RN
from lendscope.plans import scoring as SC
from lendscope.plans import status as ST
from lendscope.plans import underwriting as UW
from lendscope.streaming import ingest as SI
from lendscope.streaming import status as SS
from lendscope.streaming import underwriting as SU
from tests.oracle import assert_same, duck, spark_rows


def _same_multiset(a, b):
    ra, rb = spark_rows(a), spark_rows(b)
    assert sorted(ra, key=repr) == sorted(rb, key=repr)


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _split_source(spark, data_dir, name, parts, order_col):
    """Copy a table into ``parts`` files in arrival order (for restart tests)."""
    folder = _scratch() + f"/{name}"
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    df.repartitionByRange(parts, order_col).write.parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    return folder, files


def test_status_refresh_upsert_matches_sql(spark, odd):
    assert_same(ST.status_refresh_upsert(spark, odd), duck(odd), ST.STATUS_REFRESH_UPSERT_SQL)


def test_status_refresh_stream_equals_upsert(spark, odd):
    streamed = SS.status_refresh_stream(spark, odd)
    _same_multiset(streamed, ST.status_refresh_upsert(spark, odd))


def test_extract_ingest_stream_equals_ingest(spark, odd):
    _same_multiset(SI.extract_ingest_stream(spark, odd), P.loans(spark, odd))


def test_extract_ingest_stream_restart(spark, sf0001):
    src, files = _split_source(spark, sf0001, "loan_extract", 4, "loan_id")
    staging = _scratch() + "/extract"
    os.makedirs(staging)
    out = _scratch()
    for f in files[:2]:
        os.link(os.path.join(src, f), os.path.join(staging, f))
    SI.ingest_stream(spark, staging, out, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(os.path.join(src, f), os.path.join(staging, f))
    SI.ingest_stream(spark, staging, out, max_files_per_trigger=1)
    again = SI.ingest_stream(spark, staging, out, max_files_per_trigger=1)
    _same_multiset(again, P.loans(spark, sf0001))


def test_underwriting_stream_equals_batch(spark, odd):
    _same_multiset(SU.underwriting_stream(spark, odd), UW.batch_underwriting(spark, odd))


def test_underwriting_stream_restart_drops_late_copies(spark, sf0001):
    src, files = _split_source(spark, sf0001, "loan_applications", 3, "received_at")
    staging = _scratch() + "/apps"
    os.makedirs(staging)
    out = _scratch()
    for i, f in enumerate(files):
        os.link(os.path.join(src, f), os.path.join(staging, f))
        got = SU.underwriting_stream_run(spark, sf0001, staging, out, max_files_per_trigger=1)
    assert got.count() == got.select("application_id").distinct().count()
    _same_multiset(got, UW.batch_underwriting(spark, sf0001))


def test_decision_windows_equal_batch(spark, sf001):
    streamed = SU.application_decision_windows(spark, sf001)
    batch = SU.decision_windows_batch(
        UW.batch_underwriting(spark, sf001), spark.read.parquet(f"{sf001}/loan_applications.parquet")
    )
    got = sorted(spark_rows(streamed), key=repr)
    want = sorted(spark_rows(batch.select(*streamed.columns)), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert abs(g[3] - w[3]) < 1e-6 and abs(g[4] - w[4]) < 1e-6


def test_bi_exports_count_query_rows(spark, sf0001):
    counts = {r["export_name"]: r["row_count"] for r in RN.bi_csv_exports(spark, sf0001).collect()}
    assert counts["segment_scorecard"] == SC.segment_scorecard(spark, sf0001).count()
    assert counts["model_feature_importance"] == 82
    assert set(counts) == set(RN.EXPORTS)


def test_end_to_end_run(spark, sf0001):
    card = RN.risk_run_end_to_end(spark, sf0001)
    assert card.columns == SCORECARD_COLUMNS
    fixed = [c for c in SCORECARD_COLUMNS if c not in
             ("total_expected_loss", "expected_loss_ratio_pct", "recommended_action")]
    _same_multiset(card.select(*fixed), SC.segment_scorecard(spark, sf0001).select(*fixed))
    actions = {r[0] for r in card.select("recommended_action").distinct().collect()}
    assert actions <= {"Grow", "Maintain", "Tighten"}
    first = card.count()
    again = RN.risk_run_end_to_end(spark, sf0001)
    assert again.count() == first


def test_streams_over_an_empty_source(spark, sf0001):
    empty_src = _scratch() + "/empty_extract"
    spark.read.parquet(f"{sf0001}/loan_extract.parquet").limit(0).write.parquet(empty_src)
    got = SI.ingest_stream(spark, empty_src, _scratch())
    assert got.count() == 0 and got.columns == P.loans(spark, sf0001).columns
