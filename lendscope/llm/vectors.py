"""Nearest neighbours by one-bit codes of randomly rotated vectors.

A unit vector, rotated at random, is close to the corner of the cube given by
its signs. The signs are its code, and one number says how close it is. From
these the cosine with a query follows up to an error with a known bound. Only
vectors whose cosine may lie above the query's best so far are compared in full.

Queries go to all tasks in blocks of bounded size, one block after the other;
each task keeps the best few of its vectors, so that only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.shared import new_folder, pieces, stored

#: Queries that all tasks hold at once.
QUERY_BLOCK = 8192

#: The bound on a cosine's error, in standard deviations.
ERROR_DEVIATIONS = 4.0

FOUND = "query_id long, vec_id long, score double"


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def encode(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The index: ``vec_id``, ``vector``, ``code`` (a bit a dimension) and ``closeness`` of code and vector.

    Vectors that are null, zero or hold null or non-finite components are left out.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector")).where(_usable(F.col("vector")))

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 4096):
            bits, near = [], []
            for row in batch.column(1):
                unit = row.values.to_numpy()
                unit = unit / np.abs(unit).max()
                rotated = _rotation(len(unit)) @ (unit / np.linalg.norm(unit))
                bits.append(np.packbits(rotated > 0).tobytes())
                near.append(np.abs(rotated).sum() / np.sqrt(len(unit)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bits, pa.binary()), pa.array(near, pa.float64())], ["vec_id", "vector", "code", "closeness"])

    return rows.mapInArrow(codes, "vec_id long, vector array<double>, code binary, closeness double")


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, so that equal vectors get equal results wherever they stand."""
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def _search(index: DataFrame, shared: Broadcast[dict[int, tuple[np.ndarray, np.ndarray]]], k: int) -> DataFrame:
    """The ``k`` best of each partition for each query; ``shared`` has the queries' ids and vectors by number of dimensions."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {size: [(np.zeros(0), np.zeros(0, np.int64))] * len(ids) for size, (ids, _) in shared.value.items()}
        for batch in pieces(batches, 4096):
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            values, ends = batch.column(1).flatten().to_numpy(), np.cumsum(sizes)
            for size in np.unique(sizes):
                if size not in found:
                    continue
                rows = np.flatnonzero(sizes == size)
                names = batch.column(0).to_numpy()[rows]
                vectors = values[(ends - sizes)[rows][:, None] + np.arange(size)]
                code = np.frombuffer(b"".join(batch.column(2).take(pa.array(rows)).to_pylist()), np.uint8)
                signs = np.unpackbits(code.reshape(len(rows), -1), axis=1, count=size).astype(np.float32) * 2 - 1
                near = batch.column(3).to_numpy()[rows]
                error = ERROR_DEVIATIONS * np.sqrt(np.maximum(1 - near**2, 0) / max(size - 1, 1)) / near + 1e-5
                ids, wanted = shared.value[size]
                units = wanted / np.linalg.norm(wanted, axis=1, keepdims=True)
                turned = (units @ _rotation(int(size)).T / np.sqrt(size)).astype(np.float32)
                for start in range(0, len(ids), 256):
                    guesses = turned[start : start + 256] @ signs.T / near
                    for q, guess in enumerate(guesses, start):
                        scores, others = found[size][q]
                        least = scores[k - 1] if len(scores) >= k else -np.inf
                        if len(rows) > k:
                            least = max(least, np.partition(guess - error, len(rows) - k - 1)[len(rows) - k - 1])
                        chosen = np.flatnonzero((guess + error >= least) & (names != ids[q]))
                        if len(chosen):
                            exact = _cosines(vectors[chosen], wanted[q : q + 1])
                            scores, others = np.concatenate([scores, exact]), np.concatenate([others, names[chosen]])
                            order = np.lexsort((others, -scores))[:k]
                            found[size][q] = scores[order], others[order]
        for size, (ids, _) in shared.value.items():
            counts = [len(scores) for scores, _ in found[size]]
            if sum(counts):
                scores, others = map(np.concatenate, zip(*found[size]))
                yield pa.RecordBatch.from_pydict({"query_id": np.repeat(ids, counts), "vec_id": others.astype(np.int64), "score": scores})

    return index.mapInArrow(best, FOUND)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """The ``k`` vectors of largest cosine for each row where ``is_query`` (over the id) holds, itself left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double precision;
    ties go to the smaller id. Vectors of other lengths than the query's are no candidates.
    """
    spark = vectors.sparkSession
    index = stored(encode(vectors, id_column, vector_column), "vector-index")
    queries = index.where(is_query).select("vec_id", "vector")
    blocks = -(-queries.count() // query_block)
    found = new_folder(spark, "nearest-vectors")
    spark.createDataFrame([], FOUND).write.parquet(found)
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        by_size: dict[int, list] = {}
        for name, vector in zip(rows["vec_id"].to_pylist(), rows["vector"].to_pylist()):
            by_size.setdefault(len(vector), []).append((name, vector))
        shared = spark.sparkContext.broadcast({size: (np.array([n for n, _ in x]), np.array([v for _, v in x])) for size, x in by_size.items()})
        _search(index, shared, k).write.mode("append").parquet(found)
        shared.unpersist()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = spark.read.schema(FOUND).parquet(found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
