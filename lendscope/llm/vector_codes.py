"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by k-means in whole numbers, so that the result doesn't
depend on how vectors are spread over tasks. Most of that work is saved by metric
trees. For each part position, a block of vectors is held as a tree of balls,
and each ball knows how many parts it has and their sum. A ball inherits the
entries that may be nearest to its parts from the ball around it, and drops those
that can't be. Once one entry is left, the whole ball counts for it at once.

Trees are built from the middle: some anchors are chosen far from each other,
each takes the parts nearest to it, close anchors are merged to larger balls
upwards, and the anchors' own balls are parted in the same way downwards.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from lendscope.llm.shared import pieces, stored

#: Vectors whose trees are built together.
BLOCK = 4096

#: Parts of a ball that isn't divided further.
LEAF = 48

#: Components become whole numbers of this fraction of one.
SCALE = 256

#: Vectors with larger components are left out: their squared distances may not fit 64 bits.
LARGEST = 2.0**20


@dataclass
class Tree:
    """Balls over ``points``, which are ordered so that each ball has those from ``start`` to ``end``."""

    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    #: Numbers of the two balls inside, or -1.
    left: np.ndarray
    right: np.ndarray
    center: np.ndarray
    radius: np.ndarray


def _anchors(points: np.ndarray, count: int) -> np.ndarray:
    """The anchor that owns each point. Each new anchor is the point farthest from its own so far."""
    owner = np.zeros(len(points), int)
    chosen = [int(np.argmax(((points - points.mean(0)) ** 2).sum(1)))]
    distance = np.sqrt(((points - points[chosen[0]]) ** 2).sum(1))
    for number in range(1, count):
        new = int(np.argmax(distance))
        if not distance[new]:
            break
        gaps = np.sqrt(((points[chosen] - points[new]) ** 2).sum(1))
        # A point closer to its anchor than half the way between the two anchors can't change sides.
        near = np.flatnonzero(distance > gaps[owner] / 2)
        to_new = np.sqrt(((points[near] - points[new]) ** 2).sum(1))
        moved = to_new < distance[near]
        owner[near[moved]], distance[near[moved]] = number, to_new[moved]
        chosen.append(new)
    return owner


def build(points: np.ndarray) -> Tree:
    """A tree over the rows of ``points``."""
    points = points.astype(np.float64)
    balls: list[tuple[int, int]] = []  # the two balls inside each ball
    leaves: dict[int, np.ndarray] = {}

    def add(rows: np.ndarray) -> int:
        if len(rows) > LEAF:
            owner = _anchors(points[rows], max(2, int(len(rows) ** 0.5)))
            groups = [rows[owner == number] for number in range(owner.max() + 1)]
            groups = [group for group in groups if len(group)]
            if len(groups) > 1:
                return merge(groups)
        balls.append((-1, -1))
        leaves[len(balls) - 1] = rows
        return len(balls) - 1

    def merge(groups: list[np.ndarray]) -> int:
        numbers = [add(group) for group in groups]
        size = np.array([len(group) for group in groups], float)
        center = np.array([points[group].mean(0) for group in groups])
        radius = np.array([np.sqrt(((points[group] - c) ** 2).sum(1).max()) for group, c in zip(groups, center)])
        # The width of the ball around each two of them.
        width = np.sqrt(((center[:, None] - center) ** 2).sum(2)) + radius[:, None] + radius
        np.fill_diagonal(width, np.inf)
        for _ in range(len(groups) - 1):
            a, b = divmod(int(np.argmin(width)), len(groups))
            balls.append((numbers[a], numbers[b]))
            numbers[a] = len(balls) - 1
            gap = np.sqrt(((center[a] - center[b]) ** 2).sum())
            radius[a] = max(radius[a], radius[b], (gap + radius[a] + radius[b]) / 2)
            center[a] = (center[a] * size[a] + center[b] * size[b]) / (size[a] + size[b])
            size[a] += size[b]
            left = np.isfinite(width[a])
            left[b] = False
            width[b], width[:, b] = np.inf, np.inf
            width[a, left] = np.sqrt(((center[left] - center[a]) ** 2).sum(1)) + radius[a] + radius[left]
            width[left, a] = width[a, left]
            last = numbers[a]
        return last

    root = add(np.arange(len(points)))
    start, end, order, held = np.zeros(len(balls), int), np.zeros(len(balls), int), [], 0
    stack = [(root, False)]
    while stack:
        ball, done = stack.pop()
        if done:
            end[ball] = held
            continue
        start[ball] = held
        stack.append((ball, True))
        if ball in leaves:
            order.append(leaves[ball])
            held += len(leaves[ball])
        else:
            stack += [(inside, False) for inside in balls[ball]]
    rows = np.concatenate(order)
    sums = np.vstack([np.zeros(points.shape[1]), np.cumsum(points[rows], 0)])
    center = (sums[end] - sums[start]) / np.maximum(end - start, 1)[:, None]
    radius = np.array([np.sqrt(((points[rows[a:b]] - c) ** 2).sum(1).max(initial=0)) for a, b, c in zip(start, end, center)])
    left, right = np.array(balls).T
    # Balls inside others were made first; here the outermost comes first.
    return Tree(rows, *(x[::-1] for x in (start, end)), *(np.where(x < 0, -1, root - x)[::-1] for x in (left, right)), center[::-1], radius[::-1])


def owned(tree: Tree, points: np.ndarray, entries: np.ndarray) -> tuple[list[tuple[np.ndarray, ...]], np.ndarray, np.ndarray]:
    """Which entry owns which balls, and the nearest entry of each point in the other balls.

    Returns (start, end, entry) of balls owned as a whole, then places in the tree's order and their entries.
    Of equally near entries the first counts.
    """
    balls, possible = np.zeros(1, int), np.zeros((1, len(entries)), bool)
    possible[0, np.unique(entries, axis=0, return_index=True)[1]] = True  # a repeated entry never comes first
    real = entries.astype(np.float64)
    apart = np.sqrt(((real[:, None] - real) ** 2).sum(2))
    whole, places, nearest = [], [np.zeros(0, int)], [np.zeros(0, int)]
    while len(balls):
        distance = ((tree.center[balls][:, None] - real) ** 2).sum(2)
        best = np.where(possible, distance, np.inf).argmin(1)
        # No part of a ball is nearer to an entry than to the best one if the border between them doesn't cross the ball.
        least = distance[np.arange(len(balls)), best][:, None]
        slack = 1e-9 * (distance + least) + 1e-6
        possible &= distance - least <= 2 * tree.radius[balls][:, None] * apart[best] + slack
        alone = possible.sum(1) == 1
        whole.append((tree.start[balls[alone]], tree.end[balls[alone]], best[alone]))
        rest, possible = balls[~alone], possible[~alone]
        leaf = tree.left[rest] < 0
        for ball, allowed in zip(rest[leaf], possible[leaf]):
            at = np.arange(tree.start[ball], tree.end[ball])
            numbers = np.flatnonzero(allowed)
            gaps = ((points[tree.order[at]][:, None] - entries[numbers]) ** 2).sum(2)
            places.append(at)
            nearest.append(numbers[gaps.argmin(1)])
        inner = rest[~leaf]
        balls = np.concatenate([tree.left[inner], tree.right[inner]])
        possible = np.concatenate([possible[~leaf], possible[~leaf]])
    return whole, np.concatenate(places), np.concatenate(nearest)


def _assign(tree: Tree, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of each point."""
    whole, places, nearest = owned(tree, points, entries)
    found = np.zeros(len(points), int)
    for start, end, entry in whole:
        for a, b, number in zip(start, end, entry):
            found[tree.order[a:b]] = number
    found[tree.order[places]] = nearest
    return found


def _totals(tree: Tree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many points each entry is nearest to, and their sums. Balls owned as a whole add what they know."""
    whole, places, nearest = owned(tree, points, entries)
    sums = np.vstack([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[tree.order], 0)])
    count, total = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    for start, end, entry in whole:
        np.add.at(count, entry, end - start)
        np.add.at(total, entry, sums[end] - sums[start])
    np.add.at(count, nearest, 1)
    np.add.at(total, nearest, points[tree.order[places]])
    return count, total


def _packed(points: np.ndarray, parts: int) -> bytes:
    """A block's points and the trees over each of their parts."""
    file = io.BytesIO()
    trees = {f"{name} {i}": x for i, part in enumerate(np.split(points, parts, 1)) for name, x in asdict(build(part)).items()}
    np.savez(file, points=points.astype(np.int32), **trees)
    return file.getvalue()


def _unpacked(block: bytes, parts: int) -> Iterator[tuple[Tree, np.ndarray]]:
    with np.load(io.BytesIO(block)) as held:
        for i, points in enumerate(np.split(held["points"].astype(np.int64), parts, 1)):
            yield Tree(*(held[f"{name} {i}"] for name in Tree.__dataclass_fields__)), points


def _next_codebooks(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts that it is nearest to; unused entries stay."""
    parts, entries, size = books.shape
    shared = blocks.sparkSession.sparkContext.broadcast(books)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((parts, entries, size + 1), np.int64)
        for batch in pieces(batches, 1):
            for i, (tree, points) in enumerate(_unpacked(batch.column(0)[0].as_py(), parts)):
                count, total = _totals(tree, points, shared.value[i])
                held[i] += np.column_stack([total, count])
        yield pa.RecordBatch.from_pydict({"place": np.arange(held.size, dtype=np.int32), "total": held.ravel()})

    sums = np.zeros(parts * entries * (size + 1), np.int64)
    found = blocks.select("block").mapInArrow(totals, "place int, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums[found["place"].to_numpy()] = found["total"].to_numpy()
    sums = sums.reshape(parts, entries, size + 1)
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books)


def compress(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` and ``error`` in place of the vector, and the codebooks by part, entry and component.

    ``code`` has the number of each part's entry, ``error`` the squared distance to the coded vector, both over
    components in whole 256ths, rounded down. Codebooks start as the parts of the vectors of smallest id.

    Vectors are left out if they are null, have null, non-finite or very large components (``LARGEST``), or another
    length than most. Rows without an id count as the last. Columns named ``code`` or ``error`` are replaced.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    rest = [name for name in vectors.columns if name.lower() not in (vector_column.lower(), "code", "error")]
    rows = vectors.where(vector.isNotNull() & (F.size(vector) > 0) & usable).select(F.struct(*rest).alias("row"), vector.alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == length)

    first = rows.orderBy(F.asc_nulls_last(f"row.{id_column}"), "vector").limit(entries).select("vector").collect()
    start = np.floor(SCALE * np.array([row.vector for row in first]).reshape(len(first), length)).astype(np.int64)
    books = start.reshape(len(first), parts, length // parts).swapaxes(0, 1)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, BLOCK):
            points = np.floor(SCALE * batch.column(1).flatten().to_numpy()).astype(np.int64).reshape(-1, length)
            held = pa.ListArray.from_arrays(pa.array([0, len(points)], pa.int32()), batch.column(0))
            yield pa.RecordBatch.from_arrays([held, pa.array([_packed(points, parts)])], ["rows", "block"])

    fields = StructType([StructField("rows", ArrayType(rows.schema["row"].dataType)), StructField("block", BinaryType())])
    packed = stored(rows.mapInArrow(blocks, fields), "vector-blocks")
    for _ in range(rounds):
        books = _next_codebooks(packed, books)
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    @F.arrow_udf("array<struct<code:array<int>,error:long>>")
    def codes(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in column:
            found = []
            for block in batch:
                numbers, error = [], 0
                for book, (tree, points) in zip(shared.value, _unpacked(block.as_py(), parts)):
                    numbers.append(_assign(tree, points, book))
                    error = error + ((points - book[numbers[-1]]) ** 2).sum(1)
                numbers = np.column_stack(numbers).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, numbers.size + 1, parts, dtype=np.int32)), pa.array(numbers.ravel()))
                found.append(pa.StructArray.from_arrays([lists, pa.array(error)], ["code", "error"]))
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.concat_arrays(found))

    coded = packed.select("rows", codes("block").alias("found")).select(F.explode(F.arrays_zip("rows", "found")).alias("x"))
    return coded.select("x.rows.*", "x.found.*"), books


def digest(books: np.ndarray) -> str:
    """A checksum of codebooks: SHA-256 of their components in order."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
