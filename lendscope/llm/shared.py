"""Helpers that several steps share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendscope.session import warehouse_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder for one run's output, below the root that all executors share."""
    return f"{warehouse_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared root and read it back, so that later steps need none of its inputs."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or the first variant of it that no column of ``df`` bears."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def pieces(batches: Iterator, rows: int = 256) -> Iterator:
    """The same arrays or batches in parts of at most ``rows`` rows, to bound what Python holds at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def drop_older_half(memo: dict) -> None:
    """Remove the entries that were added first."""
    for key in list(islice(memo, len(memo) // 2)):
        del memo[key]


def joined(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays(parts) if parts else pa.array([], kind)
