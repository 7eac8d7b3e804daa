"""How the tokens of two tokenizers correspond.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
a group of tokens that stand for each other is complete. Most groups have one
token of each kind, and then the ends of both run in step: entry by entry, the
two lists of ends are equal at the current shift between their indexes. Such
stretches are jumped by comparing ever longer parts of the lists. Where the
lists differ, the shorter token is extended until both ends meet, which gives
the new shift.

No token of either kind goes on past a space, so both have an end before each.
Groups are therefore found once for each distinct word, many words at a time, and
a text's groups are those of its words. Texts where this may not hold, for
example with several spaces in a row, are aligned as a whole.

Tokens of one group are linked. In how many documents two ids are linked tells
which of them usually stand for each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from lendscope.llm.shared import drop_older_half, pieces, stored, unused
from lendscope.llm.token_files import ByteEncoder
from lendscope.llm.word_bpe import byte_symbols

#: From this share of all links on, an id pair's count goes to every task: at most half a million pairs do.
COMMON_SHARE = 2e-6

#: Groups with more links than this are counted by distinct ids before links are formed.
LARGE_GROUP = 256

#: Texts that are aligned together.
TEXTS = 64

#: Encodings, and words with their groups, that are kept between texts. Beyond that, the older half goes.
MEMO_ENTRIES = 300_000

#: Vocabularies have fewer ids than this. A pair of ids is one number: the first id times this, plus the second.
IDS = 1 << 20

_RESULT = pa.struct(
    [(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    + [("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
)


def inside_groups(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """The indexes of tokens that no group ends with, given where the tokens of ``a`` and of ``b`` end.

    Both lists rise and have the same last entry.
    """
    inside_a, inside_b = [], []
    i = j = 0
    n = len(a)
    while i < n:
        size = 1
        while i < n and a[i : i + size] == b[j : j + size]:
            i, j, size = i + size, j + size, 2 * size
        while size > 1 and i < n:
            size //= 2
            if a[i : i + size] == b[j : j + size]:
                i, j = i + size, j + size
        if i >= n:
            break
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                inside_a.append(i)
                i += 1
                x = a[i]
            else:
                inside_b.append(j)
                j += 1
                y = b[j]
        i, j = i + 1, j + 1
    return inside_a, inside_b


def _bytes(found: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Where the entries of a binary or string array begin and end, and their joined bytes."""
    _, ends, data = found.buffers()
    return np.frombuffer(ends, np.int64 if pa.types.is_large_binary(found.type) else np.int32)[: len(found) + 1].astype(np.int64), memoryview(data or b"").cast("B")


class Aligner:
    """Encodes texts with a byte-level and a piece vocabulary and finds the groups."""

    def __init__(self, byte_spec: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.bytes = ByteEncoder(byte_spec)
        self.bytes.tokenizer.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        names = {token: text for text, token in self.bytes.tokenizer.get_vocab(with_added_tokens=True).items()}
        entries = [names.get(i, "") for i in range(max(names) + 1)]
        texts = [bytes(map(byte_of.get, x)) if set(x) <= byte_of.keys() else x.encode() for x in entries]
        self.texts_a = pa.array(texts, pa.large_binary())
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        texts = [bytes([int(x[3:-1], 16)]) if self.pieces.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self.texts_b = pa.array(texts, pa.large_binary())
        self.size = max(len(self.texts_a), len(self.texts_b))
        if self.size > IDS:
            raise ValueError(f"vocabularies may have up to {IDS} ids")
        # Every id as text with each sign that may follow it.
        self.written = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(self.size)], pa.large_binary())
        # Whether spaces only begin tokens, so that words can be aligned one by one.
        self.spaces_lead = not any("▁" in name.lstrip("▁") for name in names) and not any(" " in x for x in self.bytes.special)
        self.words: dict[str, bytes] = {}

    def align(self, texts: list[str]) -> list[dict | None]:
        """For each text the fields of ``_RESULT``, or None if the two tokenizers don't give its bytes back."""
        for memo in (self.bytes, self.words):
            if len(memo) > MEMO_ENTRIES:
                drop_older_half(memo)
        words = [text.split(" ") if self._parts_at_spaces(text) else [] for text in texts]
        self._learn(set().union(*words).difference(self.words))
        found: list[dict | None] = [None] * len(texts)
        rows, spelled = [], []
        for row, (text, own) in enumerate(zip(texts, words)):
            try:
                signs = b"".join(map(self.words.__getitem__, own))
            except KeyError:
                signs = b""
            if text and not signs:
                signs = self._signs([text])[0]
            if signs:
                rows.append(row)
                spelled.append(signs)
        if rows:
            for row, result in zip(rows, self._groups(spelled)):
                found[row] = result
        return found

    def _parts_at_spaces(self, text: str) -> bool:
        return self.spaces_lead and text != "" and not any(special in text for special in self.bytes.special)

    def _learn(self, words: set[str]) -> None:
        """Align new words. One that white space begins or ends depends on its neighbours and is left out."""
        new = [word for word in words if word and not word[0].isspace() and not word[-1].isspace()]
        if new:
            self.words.update((word, signs) for word, signs in zip(new, self._signs(new)) if signs)

    def _byte_level(self, texts: list[str]) -> np.ndarray:
        """Byte-level ids of a text, or of several words one after the other, each after a space."""
        if len(texts) == 1:
            return np.frombuffer(self.bytes.encode(" " + texts[0]), np.uint32)
        # New words gain nothing from the encoder's memory of earlier ones.
        return np.array(self.bytes.tokenizer.encode_batch_fast([" " + " ".join(texts)], add_special_tokens=False)[0].ids, np.uint32)

    def _signs(self, texts: list[str]) -> list[bytes]:
        """For each text its ids, group by group, as 32-bit places in ``written``; nothing if the tokenizers don't give its bytes back.

        As text, a group's ids of the first kind come before those of the second.
        """
        ids = self.pieces.encode(texts, num_threads=1)
        b = np.fromiter(chain.from_iterable(ids), np.int64)
        ends_b, data_b = _bytes(self.texts_b.take(pa.array(b)))
        wanted = [b" " + text.encode() for text in texts]
        borders = np.cumsum([0, *map(len, wanted)])
        n_b = np.cumsum([0, *map(len, ids)])
        if data_b != b"".join(wanted) or not np.array_equal(ends_b[n_b], borders):
            same = [data_b[slice(*own)] == text for text, own in zip(wanted, pairwise(ends_b[n_b].tolist()))]
            some = [text for text, kept in zip(texts, same) if kept]
            rest = iter(self._signs(some) if some else [])
            return [next(rest) if kept else b"" for kept in same]
        a = self._byte_level(texts)
        ends_a, data_a = _bytes(self.texts_a.take(pa.array(a)))
        n_a = np.searchsorted(ends_a, borders)
        if data_a != data_b or not np.array_equal(ends_a[n_a], borders):
            return [b""] * len(texts)

        cut_a, cut_b = np.ones(len(a), bool), np.ones(len(b), bool)
        for cut, inside in zip((cut_a, cut_b), inside_groups(ends_a[1:].tolist(), ends_b[1:].tolist())):
            cut[inside] = False
        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
        end_a, end_b = np.cumsum(np.bincount(group_a)), np.cumsum(np.bincount(group_b))
        order = np.zeros(len(a) + len(b), np.uint32)
        order[np.arange(len(a)) + np.append(0, end_b)[group_a]] = a + self.size * cut_a
        order[np.arange(len(b)) + end_a[group_b]] = b + 2 * self.size * cut_b
        signs = order.tobytes()
        return [signs[4 * start : 4 * end] for start, end in pairwise((n_a + n_b).tolist())]

    def _groups(self, spelled: list[bytes]) -> Iterator[dict]:
        """Results of several texts, from what ``_signs`` gives for each."""
        order = np.frombuffer(b"".join(spelled), np.uint32).astype(np.int64)
        sizes = np.array([len(signs) // 4 for signs in spelled])
        places, data = _bytes(self.written.take(pa.array(order)))
        borders = places[np.concatenate([[0], np.cumsum(sizes)])]

        # A group's last id of the first kind has the second sign, and its last id of all has the third.
        ends = order >= 2 * self.size
        turns = (order >= self.size) & ~ends
        second = (np.cumsum(turns) - turns) > (np.cumsum(ends) - ends)
        text = np.repeat(np.arange(len(sizes)), sizes)
        n_b = np.bincount(text[second], minlength=len(sizes))
        n_a = sizes - n_b
        text_of_group, text = text[ends], text[~second]
        a, b = (order - self.size * turns)[~second], (order - 2 * self.size * ends)[second]
        cut_a, cut_b = turns[~second], ends[second]
        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        end_a, end_b = np.cumsum(in_a), np.cumsum(in_b)

        links = in_a * in_b
        large = links > LARGE_GROUP
        partners = np.where(large, 0, in_b)[group_a]
        first = np.repeat((end_b - in_b)[group_a] - np.cumsum(partners) + partners, partners)
        keys = [np.repeat(text * IDS + a, partners) * IDS + b[first + np.arange(len(first))]]
        times = [np.ones(len(first), np.int64)]
        for group in np.flatnonzero(large):
            (x, n_x), (y, n_y) = (
                np.unique(ids[end[group] - size[group] : end[group]], return_counts=True)
                for ids, end, size in ((a, end_a, in_a), (b, end_b, in_b))
            )
            keys.append((((text_of_group[group] * IDS + x) * IDS)[:, None] + y).ravel())
            times.append(np.outer(n_x, n_y).ravel())
        keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        times = np.bincount(place, np.concatenate(times), len(keys)).astype(np.int32)
        ends = np.searchsorted(keys, np.arange(len(n_a) + 1) * IDS**2)
        keys %= IDS**2

        groups, all_links = np.bincount(text_of_group), np.bincount(text_of_group, links).astype(np.int64)
        for i in range(len(n_a)):
            own = slice(ends[i], ends[i + 1])
            written = hashlib.sha256(data[borders[i] : borders[i + 1] - 1]).hexdigest()
            values = [int(n_a[i]), int(n_b[i]), int(groups[i]), int(all_links[i]), written, keys[own], times[own]]
            yield dict(zip((field.name for field in _RESULT), values))


_NOTHING = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "pairs": [], "times": []}


@lru_cache(maxsize=1)
def _aligner(byte_spec: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_spec, piece_model)


def piece_model(path: str) -> bytes:
    """The piece vocabulary's file; read where the job starts, since executors may not see that folder."""
    with open(path, "rb") as file:
        return file.read()


def _found(rows: DataFrame, byte_spec: str, piece_model: bytes) -> DataFrame:
    """``row`` and the fields of ``_RESULT`` for each ``row`` and ``text``."""
    shared = rows.sparkSession.sparkContext.broadcast((byte_spec, piece_model))

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in pieces(batches, TEXTS):
            found = [x or _NOTHING for x in aligner.align([text or "" for text in batch.column(1).to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *pa.array(found, _RESULT).flatten()], ["row", *_NOTHING])

    fields = [StructField("row", rows.schema["row"].dataType), *(StructField(x.name, from_arrow_type(x.type)) for x in _RESULT)]
    return rows.mapInArrow(groups, StructType(fields))


def align(docs: DataFrame, byte_spec: str, piece_model: bytes, text_column: str = "text") -> DataFrame:
    """``docs`` without its text, plus what links the tokens of a byte-level vocabulary (a) and of pieces (b).

    * ``n_a``, ``n_b``: tokens; ``n_groups``: groups; ``n_links``: linked pairs of tokens
    * ``groups_sha256``: a digest of the groups' ids
    * ``count_sum``: over all links, in how many documents their ids are linked
    * ``n_best``: links whose ids are linked in more documents than the first id and any other, or in as many

    Before the text stands a space, which the piece vocabulary adds by itself. A null or empty text has no tokens, nor
    has one that the piece vocabulary changes, for example by joining spaces: its numbers are 0 and its digest is empty.
    Columns of the same names in ``docs`` are replaced.
    """
    new = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    rest = [name for name in docs.columns if name.lower() not in (text_column.lower(), "n_best", "count_sum", *new)]
    number = unused(docs, "number")
    rows = docs.select(F.struct(*rest, F.monotonically_increasing_id().alias(number)).alias("row"), F.col(text_column).alias("text"))
    texts = stored(_found(rows, byte_spec, piece_model), "token-groups")

    links = texts.select(F.col(f"row.{number}").alias("text"), F.explode(F.arrays_zip("pairs", "times")).alias("x"))
    links = links.select("text", F.col("x.pairs").alias("pair"), "x.times")
    counts = stored(links.groupBy("pair").agg(F.count("*").alias("n")).withColumn("a", F.floor(F.col("pair") / IDS)), "token-pairs")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))  # one row for each id of the first vocabulary
    usual = counts.join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = F.broadcast(usual.where(F.col("n") >= COMMON_SHARE * total))
    rare = usual.where(F.col("n") < COMMON_SHARE * total)

    def sums(known: DataFrame) -> DataFrame:
        best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0))
        return known.groupBy("text").agg(best.alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    parts = sums(links.join(common, "pair"))
    if not rare.isEmpty():
        parts = parts.union(sums(links.join(common, "pair", "left_anti").join(rare, "pair")))
    parts = parts.groupBy("text").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return texts.join(parts, F.col(f"row.{number}") == F.col("text"), "left").select(
        *[f"row.{name}" for name in rest], *new, *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")]
    )
