"""Incremental ingest: cleanse extract lines as they arrive.

Kept lines are appended to the loans table and lines whose approval date
does not parse to the quarantine, both per micro-batch with replace
semantics on the batch folder, so a restart from the checkpoint neither
loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import ingest as I
from lendscope.session import output_path
from lendscope.sources.extract import EXTRACT_TABLE, scan_extract_frame
from lendscope.sources.tables import table_path
from lendscope.streaming.common import CHECKPOINT_GENERATION, read_appended, read_stream, run_available, write_batch


LOANS_SCHEMA = (
    "loan_id bigint, borr_name string, program string, loan_amount double, naics_sector string, "
    "state string, term_months int, approval_date date, status string"
)


def ingest_stream(spark: SparkSession, source: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the incremental ingest over ``source`` and return the loans table."""
    loans_table, quarantine = f"{out_dir}/loans", f"{out_dir}/quarantine"

    def sink(batch: DataFrame, batch_id: int) -> None:
        scan = scan_extract_frame(batch)
        cleansed = I.cleanse_columns(scan)
        write_batch(cleansed.where(F.col("approval_date").isNotNull()), loans_table, batch_id)
        write_batch(I.rejected_rows(scan), quarantine, batch_id)

    stream = read_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    return read_appended(spark, loans_table, LOANS_SCHEMA).select(*I.LOAN_COLUMNS)


def extract_ingest_stream(spark, data_dir):
    """Cleanse the extract as a stream into the loans table; returns the table."""
    out = output_path(spark, data_dir, "streams", CHECKPOINT_GENERATION, "extract_ingest")
    return ingest_stream(spark, table_path(data_dir, EXTRACT_TABLE), out)
