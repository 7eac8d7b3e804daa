"""Log-probabilities of texts under an n-gram model.

The model is an automaton. It keeps every word, and every longer n-gram that
occurs at least twice. A state is a history of words, and each n-gram is an arc
from the state of its words before the last, with a discounted probability.
Where no arc fits the next word, the state's failure arc leads to the history
without its first word, at the weight that makes all probabilities add up to one.
A text is read once from left to right.

The automaton may be of any size, so no task sees all of it. Texts are stored in
blocks of bounded size, as numbered words, and n-grams belong to parts by their
keys. Sizes are counted one after the other. A block asks for each distinct
n-gram once, with its own count, and the n-gram's part answers with the count in
all blocks. An n-gram can only occur twice if both n-grams that are one word
shorter do, so blocks ask for no others; most long n-grams never leave their
block. The weights of failure arcs are summed up in the same way, one size later:
of all blocks that have an arc, the one that was told so adds its probability.

Words and n-grams are known by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.shared import pieces, stored

#: Words of the longest n-grams.
ORDER = 5

#: Occurrences that an n-gram of several words needs to be an arc.
LEAST_COUNT = 2

DISCOUNT = 0.5

#: Bytes of text whose n-grams of one size make up one part, about. A task holds one part at a time.
PART_BYTES = 16_000_000

#: Tasks of a shuffle; with more parts than that, each task works on several, one after the other.
MOST_TASKS = 1 << 14

#: Words that a task reads at once.
READ = 800_000

#: With this setting, Spark removes a job's shuffle files when the job ends, not when the driver next collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: A to Z become lower case and line breaks spaces, so that a text is one line.
_ONE_LINE = bytes.maketrans(bytes(range(65, 91)) + b"\n", bytes(range(97, 123)) + b" ")
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)

#: The token that ends each text; no word is empty.
END = b""

#: What blocks are told: counts of their n-grams, or weights of failure arcs, in the order of the keys they asked for.
_ANSWER = {"part": "int", "size": "int", "n": "binary", "weight": "binary"}


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, stored, without the shuffles that led to it."""
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP)
    conf.set(CLEANUP, "true")
    try:
        return stored(df, name)
    finally:
        conf.set(CLEANUP, before)


def _line(text: str | None) -> bytes:
    return (text or "").encode().translate(_ONE_LINE)


def tokens(text: str | None) -> list[bytes]:
    """Words between white space, A to Z in lower case, and the end."""
    return [*_line(text).split(), END]


def _joint(history: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Keys of n-grams by the keys of what is left without their last and without their first word."""
    key = history * _FACTORS[0] + rest
    key = (key ^ key >> np.uint64(32)) * _FACTORS[1]
    return key ^ key >> np.uint64(29)


def _planes(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: the unused high bytes of small numbers compress to nothing."""
    return zstandard.compress(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes(), 1)


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _packed_by_part(keys: np.ndarray, bits: int, /, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Sorted ``keys`` as differences, and ``columns``, as one row of bytes for each part that has any.

    A part's keys share their first ``bits`` bits.
    """
    parts, starts = np.unique(keys >> np.uint64(64 - bits), return_index=True)
    own = [slice(*border) for border in pairwise([*starts, len(keys)])]
    packed = {"packed": [_planes(np.diff(keys[x], prepend=part << np.uint64(64 - bits))) for part, x in zip(parts, own)]}
    packed |= {name: [_planes(values[x]) for x in own] for name, values in columns.items()}
    return {"part": pa.array(parts.astype(np.int32))} | {name: pa.array(x, pa.binary()) for name, x in packed.items()}


def _unpacked_keys(data: bytes, part: int, bits: int) -> np.ndarray:
    return np.cumsum(_from_planes(data, np.uint64), dtype=np.uint64) + np.uint64(part << 64 - bits)


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.Array, np.ndarray, list[bytes]]]:
    """Ids, whether to learn from them, and lines of texts with about ``most`` words together."""
    held, lines, count = [], [], 0

    def block() -> tuple[pa.Array, np.ndarray, list[bytes]]:
        ids, learn = (pa.concat_arrays([batch.column(i) for batch in held]) for i in (0, 1))
        return ids, learn.to_numpy(zero_copy_only=False), lines

    for batch in pieces(batches, 64):
        held.append(batch)
        for text in batch.column(2).to_pylist():
            lines.append(_line(text))
            count += lines[-1].count(b" ") + 1
        if count >= most:
            yield block()
            held, lines, count = [], [], 0
    if lines:
        yield block()


def _words(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each line's tokens, the sorted keys of all distinct tokens, and each token's place among them."""
    seen: defaultdict[bytes, int] = defaultdict()
    seen.default_factory = seen.__len__
    rows = []
    for line in lines:
        row = [*line.split(), END]
        rows.append(np.fromiter(map(seen.__getitem__, row), np.int32, len(row)))
    keys, place = np.unique(np.fromiter(map(xxhash.xxh64_intdigest, seen), np.uint64, len(seen)), return_inverse=True)
    return np.array([len(row) for row in rows], np.int32), keys, place.astype(np.int32)[np.concatenate(rows)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in pieces(batches, 64) for row in batch.to_pylist())


def _to_parts(rows: DataFrame, bits: int, *order: str) -> DataFrame:
    """``rows`` of each part together, in order, in at most ``MOST_TASKS`` tasks."""
    tasks = min(1 << bits, MOST_TASKS)
    return rows.repartitionById(tasks, F.col("part") % tasks).sortWithinPartitions("part", *order)


class _Level(NamedTuple):
    """A block's n-grams of one size, but for those that can't occur twice."""

    ends: np.ndarray  #: Where they end.
    keys: np.ndarray  #: The distinct ones' keys, sorted.
    number: np.ndarray  #: For each end, the n-gram's place in ``keys``.
    n: np.ndarray | None = None  #: By key: occurrences in all texts learnt from, or 0 without an arc.
    adds: np.ndarray | None = None  #: By key: whether this block adds the arc's probability.
    at: np.ndarray | None = None  #: ``n`` of the n-gram that ends at each word.


class _Block:
    """A block's texts and the answers that it has got."""

    def __init__(self, rows: Iterator[pa.RecordBatch]) -> None:
        told: dict[tuple[str, int], list[tuple[int, bytes]]] = {}
        for row in rows:
            get = {name: row.column(name)[0] for name in row.schema.names if name != "ids"}
            if get["words"].is_valid:
                self.ids = row.column("ids").flatten()
                self.lengths, self.words = (_from_planes(get[x].as_py(), np.int32) for x in ("lengths", "words"))
                self.learn = _from_planes(get["learn"].as_py(), np.bool_)
                self.vocabulary = np.cumsum(_from_planes(get["vocabulary"].as_py(), np.uint64), dtype=np.uint64)
            else:
                kind = "n" if get["n"].is_valid else "weight"
                told.setdefault((kind, get["size"].as_py()), []).append((get["part"].as_py(), get[kind].as_py()))
        self.told = told
        self.inside = np.ones(len(self.words), bool)
        self.inside[np.cumsum(self.lengths) - self.lengths] = False

    def _told(self, kind: str, size: int, dtype: type) -> np.ndarray:
        return np.concatenate([np.empty(0, dtype), *(_from_planes(data, dtype) for _, data in sorted(self.told.pop((kind, size), [])))])

    def levels(self, counted: int) -> Iterator[_Level]:
        """N-grams of one word, two words and so on: the ``counted`` sizes, and the next one."""
        keys = self.vocabulary[self.words]
        level = _Level(np.arange(len(keys)), self.vocabulary, self.words)
        for size in range(1, counted + 1):
            answer = self._told("n", size, np.int64)
            n = answer >> 1
            at = np.zeros(len(keys), np.int64)
            at[level.ends] = n[level.number]
            yield level._replace(n=n, adds=(answer & 1).astype(bool), at=at)
            kept = at >= LEAST_COUNT
            ends = np.flatnonzero(kept[1:] & kept[:-1] & self.inside[1:]) + 1
            longer = _joint(keys[ends - 1], keys[ends])
            keys[ends] = longer
            level = _Level(ends, *np.unique(longer, return_inverse=True))
        yield level

    def left(self, histories: _Level, arcs: _Level) -> np.ndarray:
        """By key, whether one of ``histories`` is left by its failure arc anywhere in the block."""
        fails = np.append((histories.at[:-1] >= LEAST_COUNT) & (arcs.at[1:] == 0) & self.inside[1:], False)
        left = np.zeros(len(histories.keys), bool)
        left[histories.number[fails[histories.ends]]] = True
        return left

    def failures(self, size: int, histories: _Level, arcs: _Level) -> np.ndarray:
        """For each word, the weight of the failure arc of the ``size`` words before it."""
        by_key, weight = np.zeros(len(histories.keys)), np.zeros(len(self.words) + 1)
        by_key[self.left(histories, arcs)] = self._told("weight", size, np.float32)
        weight[histories.ends + 1] = by_key[histories.number]
        return weight[:-1]


def _sums(arcs: _Level, histories: _Level, lower: _Level | None, total: float) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``histories``: its arcs' probabilities together, and those of the same words after one word less.

    Only arcs that this block has to add count.
    """
    place = np.zeros(len(arcs.keys), np.int64)
    place[arcs.number] = arcs.ends
    place = place[arcs.adds & (arcs.n > 0)]
    number = np.zeros(len(arcs.at), np.int64)
    number[histories.ends] = histories.number
    chance = (arcs.at[place] - DISCOUNT) / histories.at[place - 1]
    below = (histories.at[place] - DISCOUNT) / lower.at[place - 1] if lower else (histories.at[place] + 0.5) / total
    return tuple(np.bincount(number[place - 1], x, len(histories.keys)) for x in (chance, below))


def _read(lengths: np.ndarray, arcs: list[np.ndarray], failures: list[np.ndarray]) -> np.ndarray:
    """Each text's log10 probability, in one pass from left to right.

    The state is the number of words that the automaton has in mind. ``arcs`` have for each state the next
    word's log10 probability, or NaN without such an arc; then the failure arc leads to one word less.
    An n-gram is an arc only if both n-grams one word shorter are. So a word is always read by its longest arc,
    which alone gives the next state, and many words are read at once.
    """
    totals, longest, last = np.zeros(len(lengths)), len(arcs) - 1, 0
    text = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.cumsum(lengths) - lengths
    for at in range(0, len(text), 1 << 16):
        part = slice(at, at + (1 << 16))
        reads = sum((~np.isnan(x[part]) for x in arcs[1:]), np.zeros(len(text[part]), np.int64))
        state = np.minimum(np.append(last, reads[:-1]) + 1, longest)
        state[starts[slice(*np.searchsorted(starts, (part.start, part.stop)))] - at] = 0
        # In the order of reading: the failure arcs from the longest history on, then the word.
        steps = np.zeros((len(reads), longest + 1))
        for size in range(1, longest + 1):
            np.copyto(steps[:, longest - size], failures[size][part], where=(reads < size) & (size <= state))
        steps[:, longest] = np.choose(reads, [x[part] for x in arcs])
        first = text[at]
        own = np.bincount(np.repeat(text[part] - first, longest + 1), steps.ravel())
        totals[first : first + len(own)] += own
        last = reads[-1]
    return totals


def score(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", order: int = ORDER) -> DataFrame:
    """Score all texts by a model of those where ``learn`` holds.

    Returns the id as ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens`` (all tokens
    learnt from), ``base_score`` (log10 probability by single words' smoothed frequency) and ``score`` (by the
    model). A null text counts as empty and has one token, the end. Every row comes back, also those of equal id.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    bits = max(4, math.ceil(math.log2(size / PART_BYTES + 1)))
    kind = docs.schema[id_column].dataType.simpleString()

    def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, (ids, learn, lines) in enumerate(_blocks(batches, READ), TaskContext.get().partitionId() << 32):
            lengths, vocabulary, words = _words(lines)
            columns = [lengths, learn, np.diff(vocabulary, prepend=np.uint64(0)), words]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([int(lengths[learn].sum())])]
                + [pa.array([_planes(x)], pa.binary()) for x in columns],
                ["block", "ids", "learnt", "lengths", "learn", "vocabulary", "words"],
            )

    def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, _Block]]:
        rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
        return ((block, _Block(own)) for block, own in groupby(rows, lambda row: row.column("block")[0].as_py()))

    def questions(size: int, total: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for number, block in by_block(batches):
                levels = deque([None] * 3, 4)
                levels.extend(islice(block.levels(size - 1), order))
                rows = []
                if size <= order:
                    asked = levels.pop()
                    learn = np.repeat(block.learn, block.lengths)[asked.ends]
                    n = np.bincount(asked.number[learn], minlength=len(asked.keys))
                    rows.append((size, _packed_by_part(asked.keys, bits, n=n)))
                lower, histories, arcs = list(levels)[-3:]
                if histories:
                    chance, below = _sums(arcs, histories, lower, total)
                    left = block.left(histories, arcs)
                    sent = np.flatnonzero(left | (chance > 0))
                    rows.append((size - 2, _packed_by_part(histories.keys[sent], bits, chance=chance[sent], below=below[sent], left=left[sent])))
                for of_size, columns in rows:
                    columns["block"] = pa.array([number] * len(columns["part"]), pa.int64())
                    columns["size"] = pa.array([of_size] * len(columns["part"]), pa.int32())
                    none = pa.nulls(len(columns["part"]), pa.binary())
                    names = ["part", "block", "size", "packed", "n", "chance", "below", "left"]
                    yield pa.RecordBatch.from_arrays([columns.get(name, none) for name in names], names)

        return ask

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (part, size), own in groupby(_rows(batches), lambda row: (row["part"], row["size"])):
            rows = list(own)
            held = [_unpacked_keys(row.pop("packed"), part, bits) for row in rows]
            borders = np.cumsum([len(keys) for keys in held])[:-1]
            number = np.unique(np.concatenate(held), return_inverse=True)[1]
            held.clear()

            def summed(name: str, dtype: type) -> np.ndarray:
                return np.bincount(number, np.concatenate([_from_planes(row.pop(name), dtype) for row in rows]))

            kind = "weight" if rows[0]["n"] is None else "n"
            if kind == "n":
                n = summed("n", np.int64).astype(np.int64)
                n[n < (1 if size == 1 else LEAST_COUNT)] = 0
                told = n[number] << 1
                adds = np.zeros(len(n), np.int64)
                adds[number] = np.arange(len(number))
                told[adds] += 1
            else:
                left = [np.maximum(1 - summed(name, np.float64), 1e-9) for name in ("chance", "below")]
                told = np.log10(left[0] / left[1]).astype(np.float32)[number]
            for row, values in zip(rows, np.split(told, borders)):
                if kind == "weight":
                    values = values[_from_planes(row["left"], np.bool_)]
                distinct = int(np.count_nonzero((values & 1) & (values > 1))) if kind == "n" else 0
                yield pa.RecordBatch.from_pylist([{"block": row["block"], "part": part, "size": size, "distinct": distinct, kind: _planes(values)}], answer)

    def scores(total: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, block in by_block(batches):
                arcs, failures, history = [], [np.zeros(len(block.words))], None
                for size, level in enumerate(islice(block.levels(order), order), 1):
                    if history is None:
                        arcs.append(np.log10((level.at + 0.5) / total))
                        known = level.at > 0
                    else:
                        arc = np.full(len(block.words), np.nan)
                        has = np.flatnonzero(level.at)
                        arc[has] = np.log10((level.at[has] - DISCOUNT) / history.at[has - 1])
                        arcs.append(arc)
                        failures.append(block.failures(size - 1, history, level))
                    history = level
                starts = np.cumsum(block.lengths) - block.lengths
                columns = [block.lengths.astype(np.int64), np.add.reduceat(known.astype(np.int64), starts)]
                columns += [np.add.reduceat(arcs[0], starts), _read(block.lengths, arcs, failures)]
                yield pa.RecordBatch.from_arrays([block.ids, *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

        return read

    answer = pa.schema({"block": pa.int64(), "part": pa.int32(), "size": pa.int32(), "distinct": pa.int64(), "n": pa.binary(), "weight": pa.binary()})
    texts = docs.select(id_column, F.coalesce(learn, F.lit(False)), text_column)
    blocks = _stored(
        texts.mapInArrow(in_blocks, f"block long, ids array<{kind}>, learnt long, lengths binary, learn binary, vocabulary binary, words binary"),
        "ngram-texts",
    )
    n_tokens = blocks.agg(F.coalesce(F.sum("learnt"), F.lit(0))).first()[0]
    total, known = 0.0, blocks.select(*blocks.columns, *(F.lit(None).cast(t).alias(x) for x, t in _ANSWER.items()))
    told = None
    for size in range(1, order + 2):
        asked = known.mapInArrow(questions(size, total), "part int, block long, size int, packed binary, n binary, chance binary, below binary, left binary")
        found = _stored(_to_parts(asked, bits, "size", "block").mapInArrow(answers, "block long, part int, size int, distinct long, n binary, weight binary"), "ngram-answers")
        if size == 1:
            total = n_tokens + 0.5 * ((found.agg(F.sum("distinct")).first()[0] or 0) + 1)
        told = told.union(found) if told else found
        known = blocks.unionByName(told.drop("distinct"), allowMissingColumns=True)
        known = known.repartition(min(1 << bits, MOST_TASKS), "block").sortWithinPartitions("block")
    return known.mapInArrow(scores(total), f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double").select(
        "doc_id", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
