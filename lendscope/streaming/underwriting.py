"""Continuous underwriting and hourly decision windows over the application feed.

Re-sent copies are dropped across micro-batches by a watermarked
de-duplication on the application id: the feed arrives in receipt order,
so a watermark on the arrival time never marks a first copy late, and the
de-duplication state of an id is kept for the whole horizon. The scorecard,
known states and sectors are fixed lookups computed once; the model travels
inside the scoring expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.dates import as_utc, utc_hour
from lendscope.operators import underwriting as U
from lendscope.plans.ingest import loans
from lendscope.plans.reporting import scored_scorecard
from lendscope.plans.scoring import published_model
from lendscope.session import output_path
from lendscope.sources.tables import small_lookup, table_path
from lendscope.streaming.common import (
    CHECKPOINT_GENERATION,
    latest_per_key,
    read_appended,
    read_stream,
    run_available,
    write_batch,
)

APPLICATIONS = "loan_applications"
# Messages arrive at most this long after submission; copies within it are dropped.
LATE_HORIZON = "72 hours"
WINDOW = "1 hour"


def _lookups(spark: SparkSession, data_dir: str):
    loans_df = loans(spark, data_dir)
    states, sectors = U.known_values(loans_df)
    card = small_lookup(scored_scorecard(spark, data_dir), U.MAX_LOOKUP_ROWS)
    return states, sectors, card, published_model(spark, data_dir)


def _deduplicated(stream: DataFrame, event_time: str) -> DataFrame:
    ts = f"_{event_time}_ts"
    return (
        stream.withColumn(ts, as_utc(F.col(event_time)))
        .withWatermark(ts, LATE_HORIZON)
        .dropDuplicatesWithinWatermark(["application_id"])
    )


def underwriting_stream_run(spark: SparkSession, data_dir: str, source: str, out_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Underwrite the feed at ``source`` once per application; returns the decisions table."""
    states, sectors, card, params = _lookups(spark, data_dir)
    decisions_table, rejects = f"{out_dir}/decisions", f"{out_dir}/rejected_applications"
    feed = _deduplicated(read_stream(spark, source, max_files_per_trigger), "received_at")

    def sink(batch: DataFrame, batch_id: int) -> None:
        uw = U.underwrite(batch.drop("_received_at_ts"), states, sectors, card, params)
        table = U.decisions(uw)
        write_batch(table, decisions_table, batch_id)
        write_batch(table.where(~F.col("valid")).select("application_id", "violations"), rejects, batch_id)

    run_available(feed.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    schema = (
        "application_id bigint, valid boolean, violations array<string>, predicted_pd double, "
        f"expected_loss double, segment_default_rate_pct double, segment_action string, "
        f"decision string, reasons {U.REASON_TYPE}"
    )
    return read_appended(spark, decisions_table, schema).select(*U.DECISION_COLUMNS)


def underwriting_stream(spark, data_dir):
    """Underwrite the application feed as a stream; returns the decisions table."""
    out = output_path(spark, data_dir, "streams", CHECKPOINT_GENERATION, "underwriting")
    return underwriting_stream_run(spark, data_dir, table_path(data_dir, APPLICATIONS), out)


def decision_windows_run(spark: SparkSession, data_dir: str, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly (by submission time) counts of decisions of valid applications.

    The window aggregation keeps each window's state until the watermark, 72
    hours behind the latest submission seen, passes the window's end, so a
    message up to 72 hours late is still counted in its own hour. Update
    mode emits changed windows each batch; the result keeps each window's
    last emitted row.
    """
    states, sectors, card, params = _lookups(spark, data_dir)
    log = f"{out_dir}/window_log"
    feed = _deduplicated(read_stream(spark, source, max_files_per_trigger), "submitted_at")
    uw = U.underwrite(feed, states, sectors, card, params).where(F.col("valid"))
    windows = uw.groupBy(F.window("_submitted_at_ts", WINDOW).alias("w"), "decision").agg(
        F.count(F.lit(1)).alias("applications"),
        F.sum("loan_amount").alias("requested_amount"),
        F.sum("expected_loss").alias("expected_loss"),
    ).select(F.col("w.start").alias("window_start"), "decision", "applications",
             "requested_amount", "expected_loss")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log, batch_id)

    run_available(windows.writeStream.outputMode("update").foreachBatch(sink), f"{out_dir}/checkpoint")
    schema = ("window_start timestamp, decision string, applications bigint, "
              "requested_amount double, expected_loss double")
    return latest_per_key(spark, log, ["window_start", "decision"], schema).select(
        "window_start", "decision", "applications", "requested_amount", "expected_loss"
    )


def application_decision_windows(spark, data_dir):
    """Hourly decision counts by submission time, computed as a stream."""
    out = output_path(spark, data_dir, "streams", CHECKPOINT_GENERATION, "decision_windows")
    return decision_windows_run(spark, data_dir, table_path(data_dir, APPLICATIONS), out)


def decision_windows_batch(batch_decisions: DataFrame, applications: DataFrame) -> DataFrame:
    """The same hourly counts computed from a stored decisions table (batch form)."""
    apps = applications.select("application_id", "submitted_at", "loan_amount").dropDuplicates(
        ["application_id"]
    )
    valid = batch_decisions.where(F.col("valid")).join(apps, "application_id")
    return valid.groupBy(
        utc_hour(as_utc(F.col("submitted_at"))).alias("window_start"), "decision"
    ).agg(
        F.count(F.lit(1)).alias("applications"),
        F.sum("loan_amount").alias("requested_amount"),
        F.sum("expected_loss").alias("expected_loss"),
    )
