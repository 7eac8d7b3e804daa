"""Continuous status refresh of the loans table.

A streaming aggregation keeps, per loan, the maximum (as_of, severity,
status) struct seen so far in the state store; in update mode each
micro-batch emits only the loans whose winner changed. Those rows are
appended to a status log per batch (replace semantics on the batch folder),
and the refreshed loans table is the loans with each loan's latest log row
applied. Because the winner is a maximum, a late message can never displace
a newer one and repeated messages change nothing. Messages for loans absent
from the loans table are set aside by a second, stateless query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import status_refresh as SR
from lendscope.operators.ingest import LOAN_COLUMNS
from lendscope.plans.ingest import loans
from lendscope.session import output_path
from lendscope.sources.tables import replace_table, table_path
from lendscope.streaming.common import CHECKPOINT_GENERATION, latest_per_key, read_stream, run_available, write_batch

MESSAGES = "status_updates"


def status_stream(spark: SparkSession, loans_df: DataFrame, source: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the status refresh stream over ``source`` and return the refreshed loans table."""
    log, unknown = f"{out_dir}/status_log", f"{out_dir}/unknown_loan_messages"
    # Stored once, so that no micro-batch cleanses the extract again.
    known = replace_table(loans_df.select("loan_id").distinct(), f"{out_dir}/known_loans")

    messages = read_stream(spark, source, max_files_per_trigger)
    winners = SR.message_status(messages).groupBy("loan_id").agg(
        F.max(SR.winner_struct(F.col("as_of"), F.col("status"))).alias("w")
    ).select("loan_id", "w.as_of", "w.severity", "w.status")

    def log_sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log, batch_id)

    def unknown_sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.join(known, "loan_id", "left_anti"), unknown, batch_id)

    run_available(winners.writeStream.outputMode("update").foreachBatch(log_sink), f"{out_dir}/checkpoint_log")
    run_available(
        read_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(unknown_sink),
        f"{out_dir}/checkpoint_unknown",
    )
    latest = latest_per_key(
        spark, log, ["loan_id"], "loan_id bigint, as_of timestamp_ntz, severity int, status string"
    )
    refreshed = SR.apply_latest(loans_df, replace_table(latest, f"{out_dir}/latest_status")).select(*LOAN_COLUMNS)
    return replace_table(refreshed, f"{out_dir}/loans_refreshed")


def status_refresh_stream(spark, data_dir):
    """Apply status messages to the loans as a stream; returns the refreshed loans."""
    out = output_path(spark, data_dir, "streams", CHECKPOINT_GENERATION, "status_refresh")
    return status_stream(spark, loans(spark, data_dir), table_path(data_dir, MESSAGES), out)
