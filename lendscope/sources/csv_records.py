"""Reading large CSV files with quoted line breaks in parts.

Spark reads a CSV file with quoted line breaks in one task, since a part of it may begin inside a value. Here the
file is read as lines, in as many tasks as it has parts. A line with an odd number of quotes opens or closes a value
that goes on over a line break, so the number of such lines before a line tells whether it begins inside a value.
Only the lines of records that span several lines are brought together; Spark's CSV parser then reads each record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.sources.tables import replace_table

#: Files above this size are read in parts.
LARGE_FILE_BYTES = 256 * 1024**2

_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\n][^,\n]*+|)'
#: A record that ends where its text ends: line breaks stand only inside quoted values.
_COMPLETE = rf"\A(?:{_FIELD},)*+{_FIELD}\r?\z"


def has_large_file(spark: SparkSession, path: str) -> bool:
    sizes = spark.read.format("binaryFile").load(path).select("length")
    return not sizes.where(F.col("length") > LARGE_FILE_BYTES).isEmpty()


def _count_odd_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each line how many lines with an odd number of quotes its task has read before it."""
    total = 0
    for batch in batches:
        odd = batch.column("odd").to_numpy()
        until = total + np.cumsum(odd, dtype=np.int64)
        yield batch.append_column("before", pa.array(until - odd))
        total = int(until[-1]) if len(until) else total


def _stored_lines(spark: SparkSession, path: str, staging: str) -> DataFrame:
    """The lines of all files, each with its part of the file and its place there.

    They are stored because a later read may cut the files elsewhere.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("place"),
        "value",
        (quotes % 2).cast("long").alias("odd"),
        F.col("value").rlike(_COMPLETE).alias("complete"),
        F.col("value").isin("", "\r").alias("blank"),
        F.endswith("value", F.lit("\r")).alias("returns"),
    )
    schema = "file string, part long, place long, value string, odd long, complete boolean, blank boolean, returns boolean, before long"
    return replace_table(lines.mapInArrow(_count_odd_before, schema), staging)


def read_large_csv(spark: SparkSession, path: str, columns: list[str], staging: str) -> DataFrame | None:
    """The records of headed CSV files as text columns, or None if a quote stands where CSV doesn't allow it.

    Lines end in LF or CRLF. The lines are written to ``staging``.
    """
    lines = _stored_lines(spark, path, f"{staging}/lines")
    in_file = Window.partitionBy("file").orderBy("part")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        lines.groupBy("file", "part")
        .agg(
            F.sum("odd").alias("odds"),
            F.min("before").alias("base"),
            F.min_by("returns", "place").alias("returns"),
            F.min(F.when(~F.col("blank"), F.col("place"))).alias("first"),
        )
        .select(
            "file",
            "part",
            (F.coalesce(F.sum("odds").over(earlier), F.lit(0)) - F.col("base")).alias("shift"),
            F.first("returns").over(in_file).alias("crlf"),
            F.first("first", ignorenulls=True).over(in_file).alias("header"),
        )
    )
    placed = lines.drop("returns").join(F.broadcast(parts), ["file", "part"]).withColumn("before", F.col("before") + F.col("shift"))
    alone = (F.col("before") % 2 == 0) & (F.col("odd") == 0)
    pieces = F.array_sort(F.collect_list(F.struct("part", "place", "value")))
    spanning = (
        placed.where(~alone)
        .groupBy("file", F.floor(F.col("before") / 2).alias("record"))
        .agg(pieces.alias("pieces"), F.first("crlf").alias("crlf"), F.first("header").alias("header"))
        .withColumn("value", F.array_join(F.transform("pieces", lambda piece: piece["value"]), "\n"))
        .select(F.col("pieces")[0]["place"].alias("place"), "value", "crlf", "header", F.col("value").rlike(_COMPLETE).alias("complete"))
    )
    records = placed.where(alone).select(*spanning.columns).unionByName(replace_table(spanning, f"{staging}/spanning"))
    if not records.where(~F.col("complete")).isEmpty():
        return None
    # As in Spark's own reader, a file that ends its lines in CRLF has plain line breaks inside values too.
    text = F.when(F.col("crlf"), F.regexp_replace("value", r"\r(?=\n|\z)", "")).otherwise(F.col("value"))
    schema = ", ".join(f"c{i} string" for i in range(len(columns)))
    parsed = F.from_csv("value", schema, {"escape": '"', "multiLine": "true", "lineSep": "\n"})
    return (
        records.where(F.col("place") != F.col("header"))
        .withColumn("value", text)
        .where(F.col("value") != "")
        .select(parsed.alias("record"))
        .select(*[F.col(f"record.c{i}").alias(name) for i, name in enumerate(columns)])
    )
