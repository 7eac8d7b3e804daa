"""Flat files and JSON documents for BI tools.

Exports are small aggregates (one row per sector, state, segment or model
term). Each is written as one headed file: the rows are first brought into
one partition by a shuffle, so the aggregation upstream keeps its full
parallelism, then sorted there and written with replace semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv_export(df: DataFrame, path: str, order_by: list) -> None:
    """One headed CSV file at ``path`` (a folder with one part), rows in ``order_by`` order."""
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )


def write_json_object(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as one JSON object, replacing the earlier file."""
    df.repartition(1).write.mode("overwrite").json(path)
