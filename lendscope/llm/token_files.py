"""Compact files of token ids, in document order.

A file is a Parquet table of blocks. A block holds whole documents: their ids,
lengths and first position, a table of the block's token ids from the most to
the least frequent, and the text as ranks in that table. Ranks are written as
little-endian integers of one to four bytes; their sizes stand apart in control
bytes, two bits a rank, so that a reader finds every rank by table lookup and
a running sum, without a loop. Frequent tokens take one byte.

Ids come from the ``tokenizers`` library: its byte-pair model encodes every
distinct piece of text once per few hundred thousand pieces.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.shared import new_folder, pieces
from lendscope.llm.word_bpe import byte_symbols

MAGIC = b"TOK1"

#: A block is closed once it holds this many ids; a longer document has a block to itself.
BLOCK_IDS = 1 << 20

MEMO_ENTRIES = 600_000

#: Split pattern of byte-level vocabularies.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Coarser pieces, which no word crosses.
_CHUNKS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Python takes these for white space, Unicode does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"

#: For each control byte, which of the four bytes of its four ranks are written.
_WRITTEN = np.arange(4) <= (np.arange(256)[:, None, None] >> np.array([0, 2, 4, 6])[:, None] & 3)


class ByteEncoder(dict):
    """Ids of text chunks as 32-bit integers, computed when first asked for."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.symbols = dict(enumerate(byte_symbols()))
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = [*special, *_SEPARATORS]

    def __missing__(self, chunk: str) -> bytes:
        if chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha()):
            words = [chunk]
        elif chunk[1:-1].isalpha() and chunk[0] == " " and not chunk[-1].isalpha():
            words = [chunk[:-1], chunk[-1]]
        else:
            words = _WORDS.findall(chunk)
        if len(words) > 1:
            found = b"".join([self[word] for word in words])
        else:
            ascii_word = chunk.isascii() and chunk.isprintable()
            word = chunk.replace(" ", self.symbols[32]) if ascii_word else chunk.encode().decode("latin-1").translate(self.symbols)
            found = array("I", [token.id for token in self.model.tokenize(word)]).tobytes()
        self[chunk] = found
        return found

    def encode(self, text: str) -> bytes:
        if any(special in text for special in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) > MEMO_ENTRIES:
            self.clear()
        return b"".join(map(self.__getitem__, _CHUNKS.findall(text)))


@lru_cache(maxsize=1)
def _encoder(spec: str) -> ByteEncoder:
    return ByteEncoder(spec)


def pack(ids: np.ndarray) -> bytes:
    """Ids as their table by falling frequency, control bytes and ranks. Takes memory for the largest id."""
    counts = np.bincount(ids)
    table = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    place = np.zeros(len(counts), "<u4")
    place[table] = np.arange(len(table))
    ranks = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    ranks[: len(ids)] = place[ids]
    sizes = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = (sizes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1).astype(np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[_WRITTEN[control].reshape(-1, 4)]
    return struct.pack("<QI", len(ids), len(table)) + table.tobytes() + control.tobytes() + data.tobytes()


def unpack(block: bytes) -> np.ndarray:
    """The ids that ``pack`` was given."""
    n, size = struct.unpack_from("<QI", block)
    table = np.frombuffer(block, "<u4", size, 12)
    control = np.frombuffer(block, np.uint8, -(-n // 4), 12 + 4 * size)
    data = np.frombuffer(block, np.uint8, offset=12 + 4 * size + len(control))
    ranks = np.zeros((4 * len(control), 4), np.uint8)
    ranks[_WRITTEN[control].reshape(-1, 4)] = data
    return table[ranks.view("<u4").ravel()[:n]] if n else np.zeros(0, "<u4")


def _block(keys: list[int], lengths: list[int], start: int, ids: bytes) -> bytes:
    """A block: marker, number of documents, first position in its file, document keys and lengths, packed ids."""
    head = struct.pack("<4sIQ", MAGIC, len(keys), start)
    return head + np.array(keys, "<i8").tobytes() + np.array(lengths, "<u8").tobytes() + pack(np.frombuffer(ids, "<u4"))


def write(docs: DataFrame, spec: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> str:
    """Write the token ids of all documents, each followed by ``end_id``, and return the new folder.

    Documents are dealt by ranges of their integer id and sorted within them. A null text counts
    as empty. Documents with equal ids are all kept, side by side.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(spec)
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        keys, lengths, ids, held, start = [], [], [], 0, 0

        def close() -> pa.RecordBatch:
            row = _block(keys, lengths, start, b"".join(ids))
            return pa.RecordBatch.from_pydict({"part": part, "n_ids": pa.array([held]), "block": pa.array([row])})

        for batch in pieces(batches):
            part = batch.column(2)[:1]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = encoder.encode(text or "") + end
                keys.append(key)
                lengths.append(len(found) // 4)
                ids.append(found)
                held += len(found) // 4
                if held >= BLOCK_IDS:
                    yield close()
                    start += held
                    keys, lengths, ids, held = [], [], [], 0
        if keys:
            yield close()

    path = new_folder(spark, "token-files")
    (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(blocks, "part int, n_ids long, block binary")
        .write.parquet(path)
    )
    return path


def read(spark, path: str) -> DataFrame:
    """Documents of a folder that ``write`` made: ``doc_id``, ``start`` (ids of all documents before it), ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. Only one sum per file is ever ordered in one task.
    """
    files = spark.read.schema("part int, n_ids long, block binary").parquet(path)
    sums = files.groupBy("part").agg(F.sum("n_ids").alias("held"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            offset, block = batch.column(0)[0].as_py(), batch.column(1)[0].as_py()
            magic, n, start = struct.unpack_from("<4sIQ", block)
            if magic != MAGIC:
                raise ValueError("not a block of token ids")
            keys = np.frombuffer(block, "<i8", n, 16)
            lengths = np.frombuffer(block, "<u8", n, 16 + 8 * n).astype(np.int64)
            ids = unpack(memoryview(block)[16 + 16 * n :])
            ends = np.cumsum(lengths)
            rows = [ids[a:b].tobytes() for a, b in zip(ends - lengths, ends)]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array(keys), "start": pa.array(offset + start + ends - lengths), "ids": pa.array(rows, pa.binary())}
            )

    return (
        files.join(offsets, "part")
        .select("offset", "block")
        .mapInArrow(documents, "doc_id long, start long, ids binary")
    )
