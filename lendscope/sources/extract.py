"""Scanning the raw loan extract.

The extract is read with every field as text and the used columns are bound
by name, so extra or reordered columns in a delivery do not matter. Exact
null tokens become nulls. Parquet deliveries are read directly; CSV
deliveries are read as headed text with doubled-quote escaping (set
``multiline=True`` for files with quoted line breaks; large ones are read in
parts, see ``csv_records``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.text import null_tokens_to_null
from lendscope.session import output_path
from lendscope.sources.csv_records import has_large_file, read_large_csv
from lendscope.sources.tables import broadcast_if_small, read_table, replace_table

EXTRACT_TABLE = "loan_extract"
KEY = "loan_id"
# Raw columns the ingest uses, by name.
USED_COLUMNS = [
    "BorrName", "Program", "GrossApproval", "NaicsCode",
    "BorrState", "TermInMonths", "ApprovalDate", "LoanStatus",
]
# The starts of more sort tasks than this are joined by a shuffle.
MAX_SORT_TASKS = 1_000_000


def _bind(raw: DataFrame, more: tuple[str, ...] = (), key: str | None = KEY) -> DataFrame:
    names = [*USED_COLUMNS, *more]
    keys = [key] if key else []
    missing = [c for c in [*keys, *names] if c not in raw.columns]
    if missing:
        raise ValueError(f"extract lacks columns {missing}")
    return raw.select(
        *[F.col(c).cast("bigint").alias(c) for c in keys],
        *[null_tokens_to_null(F.col(c).cast("string")).alias(c) for c in names],
    )


def scan_extract(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """The extract table of ``data_dir`` as text, null tokens nulled; ``more`` names columns beyond the usual ones."""
    return _bind(read_table(spark, data_dir, EXTRACT_TABLE), more)


def scan_extract_frame(raw: DataFrame) -> DataFrame:
    """The same scan over an extract already loaded as a DataFrame."""
    return _bind(raw)


def _read_csv(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
    )
    try:
        whole = reader.csv(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"extract not found at {path}") from exc
        raise
    if multiline and has_large_file(spark, path):
        in_parts = read_large_csv(spark, path, whole.columns, output_path(spark, path, "csv_records"))
        return whole if in_parts is None else in_parts
    return whole


def scan_extract_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Scan a headed CSV delivery: all columns as text, bound by header name."""
    return _bind(_read_csv(spark, path, multiline))


def scan_unnumbered_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Scan a headed CSV delivery that has no loan numbers."""
    return _bind(_read_csv(spark, path, multiline), key=None)


def number_lines(raw: DataFrame, staging: str) -> DataFrame:
    """``raw`` with ``loan_id``: each line's place, from 1, when all lines are sorted by their columns.

    Equal lines can swap places without a difference, so the same delivery always gives the same rows, however
    it is split. The order they were read in only spreads very frequent lines over several tasks. The sorted
    lines are written to ``staging``, replacing what is there, so that their places are settled before use.
    """
    by_read = raw.withColumn("_read", F.monotonically_increasing_id())
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    in_order = by_read.orderBy(*raw.columns, "_read").select(
        *raw.columns, F.spark_partition_id().alias("_part"), in_task.alias("_place")
    )
    placed = replace_table(in_order, staging)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    numbered = placed.join(broadcast_if_small(starts, MAX_SORT_TASKS), "_part")
    return numbered.select((F.col("_start") + F.col("_place") + 1).alias(KEY), *raw.columns)


def head_sample(raw: DataFrame, n: int, key: str = KEY) -> DataFrame:
    """The first ``n`` lines of ``raw`` in ascending order of the integer ``key``, which is never null."""
    from lendscope.operators.selection import choose_first

    return choose_first(raw, F.col(key).cast("long"), [], lambda size: min(size, n), "_first").where("_first").drop("_first")
