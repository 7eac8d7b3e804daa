"""Byte-pair encoding with word-end symbols, computed over tries of distinct words.

A text is mostly words seen before, and new words mostly begin like others. So
the distinct new words of a few hundred texts go into a trie, and a depth-first
walk notes at each node the last token of the encoding of the word's beginning.
That token decides the rest: dropping it leaves a shorter beginning, whose own
encoding the walk already knows. A shared beginning is thus encoded once.

The last token at a node is the one vocabulary entry that ends there and that
byte-pair merging would leave standing beside the token before it.

Results equal those of the ``tokenizers`` library for files of this kind: NFC
and lower case, white space dropped, words split by a pattern, byte-level
symbols and a word-end suffix. Special tokens in a text become their ids.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.shared import drop_older_half, joined, pieces

#: Encodings kept between texts. Beyond that many, the older half goes.
MEMO_ENTRIES = 700_000

#: What Unicode calls white space. Python's ``split`` also parts at U+001C to U+001F.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[^{WHITE_SPACE}]+")
_SEPARATOR = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    symbols = {byte: chr(byte) for byte in kept}
    for byte in range(256):
        symbols.setdefault(byte, chr(256 + len(symbols) - len(kept)))
    return [symbols[byte] for byte in range(256)]


class WordEncoder:
    """Encodes texts by one tokenizer file, given as its JSON text."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model = parts["model"]
        self.end = model["end_of_word_suffix"]
        if not self.end or parts["decoder"] is not None:
            raise ValueError("only vocabularies with a word-end suffix and no decoder are supported")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.words = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.merges: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        self.length = {token: 1 for token in self.vocabulary.values()}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, merged = self.vocabulary[left], self.vocabulary[right], self.vocabulary[left + right]
            self.merges[a, b] = rank
            self.halves[merged] = (a, b, rank)
            self.length[merged] = self.length[a] + self.length[b]
        self.longest = max(self.length.values())
        self.length[-1] = 0
        self.symbols = dict(enumerate(byte_symbols()))
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.standing = {text: token for text, token in self.vocabulary.items() if self._stands(token)}
        self.beside: dict[tuple[int, int], bool] = {}
        self.memo: dict[str, bytes] = {}
        self._add_special()

    def _add_special(self) -> None:
        self.memo.update((text, np.int32(token).tobytes()) for text, token in self.special.items())

    def _apart(self, left: int, right: int, limit: float = inf) -> bool:
        """Whether merging leaves a border between two tokens, looking at merges earlier than ``limit``.

        The border falls if some token at the end of ``left`` and one at the start of ``right``,
        as they grow, have a merge of their own that comes before those that absorb them. Of
        equal merges the leftmost comes first.
        """
        a, until_a = left, limit
        while True:
            b, until_b = right, limit
            while True:
                rank = self.merges.get((a, b), inf)
                if rank < until_a and rank <= until_b:
                    return False
                if b not in self.halves:
                    break
                b, _, until_b = self.halves[b]
            if a not in self.halves:
                return True
            _, a, until_a = self.halves[a]

    def _stands(self, token: int) -> bool:
        """Whether merging the symbols of ``token`` gives ``token``. Its halves come before it in the vocabulary."""
        halves = self.halves.get(token)
        return halves is None or self._apart(*halves) and self._stands(halves[0]) and self._stands(halves[1])

    def _last_token(self, path: str, last: list[int]) -> int:
        """The last token of the encoding of ``path``, of which ``last`` has those of all shorter beginnings."""
        depth = len(last)
        # Mostly the symbol extends the token before it or stands alone.
        extended = depth - 1 - self.length[last[-1]]
        for start in (extended, depth - 1, *range(max(0, depth - self.longest), depth - 1)):
            token = self.standing.get(path[start:])
            if token is None:
                continue
            if not start:
                return token
            pair = (last[start], token)
            apart = self.beside.get(pair)
            if apart is None:
                apart = self.beside[pair] = self._apart(*pair)
            if apart:
                return token
        raise ValueError(f"no token ends {path!r}")

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Token ids of each word as 32-bit integers; words are given in byte-level symbols.

        Sorted, the words are their trie in depth-first order: what a word shares with the one
        before it is the path to the node where it branches off, and its states are still there.
        """
        found: dict[str, bytes] = {}
        length, last_token = self.length, self._last_token
        last = [-1]
        before = ""
        for word in sorted(words):
            shared, size = 0, len(word) - 1
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            shared = min(shared, size, len(last) - 1)
            del last[shared + 1 :]
            for depth in range(shared + 1, size + 1):
                last.append(last_token(word[:depth], last))
            token = last_token(word + self.end, last)
            ids = [token]
            depth = size + 1 - length[token]
            while depth:
                token = last[depth]
                ids.append(token)
                depth -= length[token]
            found[word] = array("i", ids[::-1]).tobytes()
            before = word
        return found

    def _words(self, chunk: str) -> list[str]:
        if not chunk.isascii():
            chunk = unicodedata.normalize("NFC", chunk).replace("\u03a3", "\u03c3")
        chunk = chunk.lower()
        if chunk.isalpha():
            return [chunk]
        if chunk[:-1].isalpha() and not chunk[-1].isalpha():
            return [chunk[:-1], chunk[-1]]
        return self.words.findall(chunk)

    def _learn(self, chunks: set[str]) -> None:
        split = {chunk: self._words(chunk) for chunk in chunks}
        new = {
            word: word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.symbols)
            for words in split.values()
            for word in words
            if word not in self.memo
        }
        ids = self.encode_words(set(new.values()))
        self.memo.update((word, ids[symbols]) for word, symbols in new.items())
        for chunk, words in split.items():
            if len(words) != 1 or words[0] != chunk:
                self.memo[chunk] = b"".join([self.memo[word] for word in words])

    def _chunks(self, text: str) -> list[str]:
        if self.specials and "<" in text and self.specials.search(text):
            parts = self.specials.split(text)
            return [c for part in parts for c in ([part] if part in self.special else self._chunks(part))]
        return _CHUNK.findall(text) if _SEPARATOR.search(text) else text.split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self._chunks(text) for text in texts]
        distinct = {chunk for chunks in split for chunk in chunks}
        new = distinct.difference(self.memo)
        if new and len(self.memo) + len(new) > MEMO_ENTRIES:
            drop_older_half(self.memo)
            self._add_special()
            self.beside.clear()
            new = distinct.difference(self.memo)
        self._learn(new)
        return [np.frombuffer(b"".join(map(self.memo.__getitem__, chunks)), np.int32) for chunks in split]


class WordDecoder:
    """The token strings of a tokenizer file, given as its JSON text; all that decoding needs."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        strings = {token: text for text, token in parts["model"]["vocab"].items()}
        strings |= {token["id"]: token["content"] for token in parts["added_tokens"]}
        self.ids, self.texts = pa.array(strings, pa.int32()), pa.array(strings.values(), pa.string())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Tokens joined by spaces, as files without a decoder give them; nulls and unknown ids are left out."""
        ends = ids.offsets.to_numpy()
        places = pc.index_in(ids.values.slice(ends[0], ends[-1] - ends[0]), value_set=self.ids)
        kept = np.append(np.int32(0), np.cumsum(places.is_valid(), dtype=np.int32))
        texts = self.texts.take(places.drop_null())
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(kept[ends - ends[0]]), texts), " ")


@lru_cache(maxsize=1)
def _encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


@lru_cache(maxsize=1)
def _decoder(spec: str) -> WordDecoder:
    return WordDecoder(spec)


def tokenizer_text(path: str) -> str:
    """The tokenizer file; read where the job starts, since executors may not see that folder."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _ids(encoder: WordEncoder, texts: pa.Array) -> pa.ListArray:
    found = encoder.encode([x or "" for x in texts.to_pylist()])
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))


def encode(text: Column, spec: str) -> Column:
    """Token ids of a text column as ``array<int>``. A null text counts as empty and gives no ids."""
    shared = SparkSession.active().sparkContext.broadcast(spec)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value)
        for batch in batches:
            yield joined([_ids(encoder, texts) for texts in pieces([batch])], pa.list_(pa.int32()))

    return ids(text)


def decode(ids: Column, spec: str) -> Column:
    """The text of a column of token ids. Null gives an empty text."""
    shared = SparkSession.active().sparkContext.broadcast(spec)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(shared.value)
        for batch in batches:
            yield joined([decoder.decode(rows) for rows in pieces([batch])], pa.string())

    return text(ids)


def encode_and_decode(text: Column, spec: str) -> Column:
    """A struct of the ``ids`` of a text and the text ``decoded`` from them, as ``encode`` and ``decode`` give them.

    Both are done by one Python process, which needs less memory than one for each.
    """
    shared = SparkSession.active().sparkContext.broadcast(spec)

    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = _encoder(shared.value), _decoder(shared.value)
        for batch in batches:
            ids = [_ids(encoder, texts) for texts in pieces([batch])]
            decoded = joined([decoder.decode(x) for x in ids], pa.string())
            yield pa.StructArray.from_arrays([joined(ids, pa.list_(pa.int32())), decoded], ["ids", "decoded"])

    return both(text)
