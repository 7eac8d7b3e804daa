"""Documents that hold passages of test sets.

A test item's windows are its runs of ten words; a shorter item is one window.
The hashes of all windows go to every task. A document's words are numbered by
the test sets' vocabulary, so that only runs of known words need hashing; where
a hash is found, the words themselves decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.shared import joined, pieces, unused

#: Characters of test items that tasks hold at once; larger test sets are searched in several such parts.
PART_CHARS = 32_000_000

#: Lower case for A to Z; a space for every other byte that isn't part of a word.
_WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte >= 128 else 32
    for byte in range(256)
)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_RESULT = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


def words(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


def _hashes(numbers: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` numbers."""
    total = np.zeros(len(numbers) - size + 1, np.uint64)
    for i in range(size):
        total = total * _FACTOR + numbers[i : i + len(total)]
    return total ^ total >> np.uint64(31)


class Windows:
    """The windows of some test items, by length, hash and words."""

    def __init__(self, items: list[tuple[str | None, str]], size: int):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], set[str | None]] = {}
        for item, text in items:
            row = tuple(self.numbers.setdefault(word, len(self.numbers) + 1) for word in words(text))
            length = min(size, len(row))
            for start in range(len(row) - length + 1 if row else 0):
                self.items.setdefault(row[start : start + length], set()).add(item)
        by_size: dict[int, list] = {}
        for window in self.items:
            by_size.setdefault(len(window), []).append(window)
        self.hashes = {n: np.unique(_hashes(np.array(x, np.uint64).ravel(), n)[::n]) for n, x in by_size.items()}

    def find(self, text: str) -> dict:
        found = words(text)
        numbers = np.fromiter((self.numbers.get(word, 0) for word in found), np.uint64, len(found))
        unknown = np.concatenate([[0], np.cumsum(numbers == 0)])
        hit, items = np.zeros(len(found), bool), set()
        for size, hashes in self.hashes.items():
            if len(found) < size:
                continue
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            if not len(starts):
                continue
            for start in starts[np.isin(_hashes(numbers, size)[starts], hashes)].tolist():
                holders = self.items.get(tuple(numbers[start : start + size].tolist()))
                if holders:
                    hit[start : start + size] = True
                    items |= holders
        return {"n_words": len(found), "hits": np.flatnonzero(hit).tolist(), "items": sorted(items - {None})}


def _parts(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[str, str]]]:
    """All test items, in parts of bounded size. Items without an id can be hit but not named."""
    rows = benchmark.select(F.col(id_column).cast("string"), text_column).where(F.col(text_column).isNotNull())
    part, held = [], 0
    for item, text in rows.toLocalIterator():
        if part and held + len(text) > PART_CHARS:
            yield part
            part, held = [], 0
        part.append((item, text))
        held += len(text)
    yield part


def find_passages(
    text: Column, benchmark: DataFrame, window_words: int = 10, id_column: str = "item_id", text_column: str = "text"
) -> Column:
    """What a text shares with the test items: a struct of ``n_words``, ``hits`` and ``items``.

    ``hits`` are the numbers, from 0, of the words inside any window of an item; ``items`` the sorted
    ids of the items that have such a window. Words are runs of letters and digits, A to Z in lower
    case. Null has no words.
    """
    context = SparkSession.active().sparkContext

    def search(items: list[tuple[str, str]]) -> Column:
        shared = context.broadcast((items, window_words))

        @F.arrow_udf("n_words long, hits array<int>, items array<string>")
        def passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            windows = Windows(*shared.value)
            for batch in batches:
                yield joined([pa.array([windows.find(x or "") for x in part.to_pylist()], _RESULT) for part in pieces([batch])], _RESULT)

        return passages(text)

    def merged(a: Column, b: Column) -> Column:
        return F.struct(
            a["n_words"].alias("n_words"),
            F.array_sort(F.array_union(a["hits"], b["hits"])).alias("hits"),
            F.array_sort(F.array_union(a["items"], b["items"])).alias("items"),
        )

    return reduce(merged, [search(part) for part in _parts(benchmark, id_column, text_column)])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that hold no window of any test item, with all their columns."""
    found = unused(docs, "passages")
    return docs.withColumn(found, find_passages(F.col(text_column), benchmark)).where(F.size(F.col(found)["hits"]) == 0).drop(found)


def cut_passages(text: str, hits: list[int]) -> str:
    """``text`` without the words numbered in ``hits`` and what stands between neighbours among them."""
    data = text.encode()
    places = [match.span() for match in re.finditer(rb"[^ ]+", data.translate(_WORD_BYTES))]
    kept, end = [], 0
    chosen = set(hits)
    for number in sorted(chosen):
        if number - 1 not in chosen:
            kept.append(data[end : places[number][0]])
        end = places[number][1]
    return b"".join([*kept, data[end:]]).decode()
