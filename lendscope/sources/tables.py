"""Reading input tables and writing replaceable output tables.

Input tables are Parquet files named after the table inside one folder.

An output table is a folder of versions. Replacing it writes a new version and
then adds that version's name to the table's list; readers take the newest
listed one. So a write that fails or stops leaves the earlier version in place,
and a table can be replaced by what was computed from it. Earlier versions stay
until their owner removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Where a table lists its complete versions.
VERSIONS = "versions"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir``; a missing table is an error."""
    path = table_path(data_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input table {name!r} not found at {path}") from exc
        raise


def replace_tables(tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Write all ``tables`` as the newest version at ``path`` and read them back. They change together or not at all."""
    spark = next(iter(tables.values())).sparkSession
    version = f"version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, df in tables.items():
        df.write.parquet(f"{path}/{version}/{name}")
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{path}/{VERSIONS}")
    return {name: spark.read.parquet(f"{path}/{version}/{name}") for name in tables}


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path``, then read it back."""
    return replace_tables({"": df}, path)[""]


def read_stored(spark: SparkSession, path: str, name: str = "") -> DataFrame:
    """The newest version of a table that was written to ``path``, or plain Parquet files; neither is an error.

    ``name`` chooses among tables that were written together.
    """
    try:
        version = spark.read.schema("version string").parquet(f"{path}/{VERSIONS}").agg(F.max("version")).first()[0]
        return spark.read.parquet(f"{path}/{version}/{name}")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"no stored table at {path}") from exc
        raise


def table_state(df: DataFrame) -> str:
    """A name for what the files behind ``df`` hold now: it changes when a file is added, removed or written anew."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    total = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return f"{total[0]} files, {total[1]}"


def bounded_rows(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a table that is known to be small, refusing one that is not.

    Used for model parameters and other model-sized tables only: at most
    ``max_rows + 1`` rows ever reach the driver.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to bring it to the driver")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join for ``df`` only when its row count is within ``max_rows``.

    Beyond the bound the join is left to the planner (sort-merge or, with
    adaptive execution, a runtime-sized choice).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialize_small(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Checkpoint ``df`` to the shared folder and report whether it has at most ``max_rows`` rows."""
    from lendscope.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return stored, stored.count() <= max_rows


def small_lookup(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialise a lookup table once and broadcast it only if it is within ``max_rows``.

    The table is checkpointed to the shared checkpoint folder (which cuts its
    lineage and makes the count free to reuse); beyond the bound it is
    returned without a hint and joins fall back to a shuffle join.
    """
    stored, small = materialize_small(df, max_rows)
    return F.broadcast(stored) if small else stored
