"""Source and sink helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.sources.tables import table_path

BATCH_COLUMN = "batch_id"
# Streaming checkpoints are tied to the query plan that wrote them. The
# registered jobs keep theirs under this generation; bump it whenever a
# streaming plan changes in a way its old checkpoint cannot resume.
CHECKPOINT_GENERATION = "g2"


def stream_source_path(path: str, files: list[str]) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob.

    ``files`` are the files Spark found at ``path``: a file's own name ends its path, a folder's does not.
    """
    name = path.rstrip("/").rpartition("/")[2]
    if len(files) == 1 and files[0].rpartition("/")[2] == name:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), max_files_per_trigger)


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, with the schema taken from the files."""
    found = spark.read.parquet(path)
    reader = spark.readStream.schema(found.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path, found.inputFiles()))


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Idempotent per-batch append: the batch's rows replace its own folder only."""
    df.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")


def _written(spark: SparkSession, table: str, schema: str | None) -> DataFrame | None:
    """The table, or None if ``schema`` is given and no batch was written to it."""
    try:
        return spark.read.parquet(table)
    except AnalysisException as exc:
        if schema is not None and exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_appended(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """All batches of an appended table, without the batch column.

    A stream whose source held no rows has written no batch; with ``schema``
    the result is then empty instead of an error.
    """
    found = _written(spark, table, schema)
    return spark.createDataFrame([], schema) if found is None else found.drop(BATCH_COLUMN)


def latest_per_key(spark: SparkSession, table: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """From an update-mode log, each key's row of the highest batch (empty when none was written)."""
    log = _written(spark, table, schema)
    if log is None:
        return spark.createDataFrame([], schema)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    best = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
