"""Groups of near-copies: texts whose 64-bit fingerprints differ in few bits.

Fingerprints are searched in vantage-point trees. Two that differ in at most k
bits agree in all but k of any set of bit blocks, so each choice of the other
blocks, with their value, is the root of a tree of its own: only fingerprints
of one root are compared. Below a root, a tree parts fingerprints by their
distance to a vantage point. By the triangle inequality a linked pair's
distances differ by k at most, so it suffices that both sides keep the points
near the border. Roots with many fingerprints are parted so on the cluster,
before any task sees them whole; the rest is parted within a task. Where distances
don't part such a root, its fingerprints are dealt to blocks, and every two blocks
are compared in a group of their own.

Equal fingerprints count once. Every leaf ties its groups to one member rather
than listing pairs, and the ties of all leaves are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.components import components
from lendscope.llm.shared import pieces, stored, unused
from lendscope.session import ensure_checkpoint_dir

#: Fingerprints that a task compares at once, in one matrix.
LEAF = 1024

#: Fingerprints that a task may hold of one root.
ROOT_ROWS = 500_000

#: Bits set in each byte value, for counting bits of many hashes at once.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64)
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def _fingerprint(text: str, size: int) -> int:
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], 42) for a, b in zip(starts, ends[min(size, len(words)) - 1 :].tolist())]
    lanes = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of a text's word sequences as a long: each bit is the majority of their hashes' bits.

    A to Z count as lower case; a text with fewer words is one sequence. Null and texts without
    words give 0.
    """

    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(x or "", shingle_words) for part in pieces([texts]) for x in part.to_pylist()], pa.int64())

    return bits(text)


def _ties(codes: np.ndarray, rows: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that connect just what pairs within ``most`` bits connect; the second is the smaller row."""
    if len(rows) <= LEAF:
        near = np.bitwise_count(codes[rows][:, None] ^ codes[rows]) <= most
        if near.sum() > len(rows):
            least = np.arange(len(rows))
            while True:
                now = np.where(near, least, len(rows)).min(1)
                if (now == least).all():
                    break
                least = now
            moved = least < np.arange(len(rows))
            yield rows[moved], rows[least[moved]]
        return
    distance = np.bitwise_count(codes[rows] ^ codes[rows[0]]).astype(int)
    border = np.median(distance) + most // 2
    inner, outer = rows[distance <= border], rows[distance > border - most]
    if max(len(inner), len(outer)) <= 0.7 * len(rows):
        yield from _ties(codes, inner, most)
        yield from _ties(codes, outer, most)
        return
    # Too alike to be parted: take whole groups out, each found outwards from one member.
    while len(rows):
        first, rows, reached = rows[0], rows[1:], rows[:1]
        while len(reached) and len(rows):
            near = (np.bitwise_count(codes[reached[:64]][:, None] ^ codes[rows]) <= most).any(0)
            found, rows, reached = rows[near], rows[~near], reached[64:]
            if len(found):
                yield found, np.full(len(found), first)
                reached = np.concatenate([reached, found])


def _roots(codes: int, most: int) -> list[int]:
    """Bit masks of which linked fingerprints agree in at least one; finer ones for more fingerprints."""
    for blocks in range(most + 1, 17):
        edges = [64 * i // blocks for i in range(blocks + 1)]
        masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
        if codes >> (64 * (blocks - most) // blocks) < LEAF:
            break
    return [sum(chosen) for chosen in combinations(masks, blocks - most)]


def _by_two_blocks(members: DataFrame) -> DataFrame:
    """Rows of each root dealt to ``blocks`` blocks, and one root for every two blocks, so that all rows still meet."""
    own, every = F.pmod(F.xxhash64("code"), "blocks"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    met = F.transform(every, lambda other: F.xxhash64("root", F.least(own, other), F.greatest(own, other)))
    return members.select(F.explode(met).alias("root"), "code", "node")


def _part_large(members: DataFrame, most: int, root_rows: int) -> DataFrame:
    """Part roots until each has about ``root_rows`` fingerprints at most: by distance to a vantage point, or else by blocks."""
    done = []
    while True:
        sizes = members.groupBy("root").agg(F.count("*").alias("n"), F.min("code").alias("vantage"))
        large = sizes.where(F.col("n") > root_rows).checkpoint()
        if large.isEmpty():
            return members if not done else done[0].union(members) if len(done) == 1 else _union([*done, members])
        apart = members.join(large, "root").withColumn("distance", F.bit_count(F.col("code").bitwiseXOR(F.col("vantage"))))
        border = apart.groupBy("root").agg((F.percentile_approx("distance", 0.5) + most // 2).alias("border")).checkpoint()
        sides = apart.join(border, "root").select(
            "root", "n", "code", "node",
            F.explode(F.array_compact(F.array(
                F.when(F.col("distance") <= F.col("border"), F.lit(0)),
                F.when(F.col("distance") > F.col("border") - most, F.lit(1)),
            ))).alias("side"),
        )
        worth = sides.groupBy("root", "n", "side").count().groupBy("root").agg(
            (F.max("count") <= 0.7 * F.max("n")).alias("parts"), F.ceil(2 * F.max("n") / root_rows).alias("blocks")
        ).checkpoint()
        done.append(members.join(large, "root", "left_anti"))
        done.append(_by_two_blocks(members.join(worth.where("NOT parts"), "root")))
        members = sides.join(worth.where("parts"), "root", "left_semi").select(
            F.xxhash64("root", "side").alias("root"), "code", "node"
        ).checkpoint()


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def links(codes: DataFrame, max_bits: int = 4, root_rows: int = ROOT_ROWS) -> DataFrame:
    """Ties ``a``, ``b`` between nodes, which connect just what pairs of codes within ``max_bits`` connect.

    ``codes`` has one row for each distinct ``code`` (long) with its ``node`` (long).
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in _roots(codes.count(), max_bits)]
    roots = F.array(*[F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(masks)])
    members = _part_large(codes.select(F.explode(roots).alias("root"), "code", "node"), max_bits, root_rows)

    def ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in (*batches, None):  # rows of a root are neighbours, but may cross batches
            if batch is not None:
                now = np.stack([batch.column(i).to_numpy() for i in range(3)])
                rest = now if rest is None else np.concatenate([rest, now], axis=1)
            if rest is None or not rest.shape[1]:
                continue
            borders = np.flatnonzero(np.diff(rest[0])) + 1
            whole = rest.shape[1] if batch is None else (borders[-1] if len(borders) else 0)
            edges = [0, *borders[borders < whole].tolist(), whole]
            found = [
                (rest[2, a], rest[2, b])
                for start, end in zip(edges, edges[1:])
                if end - start > 1
                for a, b in _ties(rest[1].view(np.uint64), np.arange(start, end), max_bits)
            ]
            rest = rest[:, whole:]
            if found:
                a, b = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)})

    return members.repartition("root").sortWithinPartitions("root").mapInArrow(ties, "a long, b long")


def near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id among its near-copies.

    Near-copies are texts connected by pairs of fingerprints that differ in at most ``max_bits`` bits.
    Ids are integers; rows that repeat an id come back as often. Texts without words are copies of each other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = stored(
        docs.select(F.col(id_column).cast("long").alias("doc_id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    codes = prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("node")).checkpoint()
    groups = components(links(codes, max_bits))
    named = (
        codes.join(groups, "node", "left")
        .select(F.col("code").alias("fingerprint"), F.coalesce("component", "node").alias("component_id"))
        .checkpoint()
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that have the smallest id among their near-copies, with all their columns.

    Documents without an id can't be named as copies and all stay. Of rows that repeat both id and text, one stays;
    rows of one id with different texts stay or go together.
    """
    named = docs.where(F.col(id_column).isNotNull())
    kept = near_copies(named, id_column, text_column).where("doc_id = component_id").groupBy("doc_id").count().checkpoint()
    key = unused(docs, "kept_id")

    def chosen(ids: DataFrame) -> DataFrame:
        return named.join(ids.select(F.col("doc_id").alias(key)), F.col(id_column) == F.col(key), "left_semi")

    found = chosen(kept.where("count = 1")).union(docs.where(F.col(id_column).isNull()))
    repeated = kept.where("count > 1")
    return found if repeated.isEmpty() else found.union(chosen(repeated).dropDuplicates([id_column, text_column]))
