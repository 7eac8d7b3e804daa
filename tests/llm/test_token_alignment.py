import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendscope.llm import token_alignment, word_bpe

TEXTS = [
    None, "", " ", "the cat", "the cat", "The  cat", "<|endoftext|> </s>", "é😀漢字 ½ naïveté", "=" * 70, "x" * 3000 + " the",
    "internationalization of tokenizers\nand ünusual Wörter", "▁the", "tab\tx", "the cat sat on the mat " * 30,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _groups(text, tokenizer, pieces):
    """Groups of ids by what both tokenizers' tokens spell, or nothing if that isn't the text."""
    if not text:
        return []
    byte_of = {symbol: byte for byte, symbol in enumerate(word_bpe.byte_symbols())}
    found = tokenizer.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(byte_of[x] for x in token)) for i, token in zip(found.ids, found.tokens)]
    names = {i: pieces.id_to_piece(i) for i in pieces.encode(text)}
    b = [(i, bytes([int(names[i][3:5], 16)]) if pieces.is_byte(i) else names[i].replace("▁", " ").encode()) for i in pieces.encode(text)]
    if any(b"".join(x for _, x in side) != f" {text}".encode() for side in (a, b)):
        return []
    ends = [dict(enumerate(accumulate(len(x) for _, x in side))) for side in (a, b)]
    borders = sorted(set(ends[0].values()) & set(ends[1].values()))
    own = [[[i for k, (i, _) in enumerate(side) if low < end[k] <= high] for side, end in zip((a, b), ends)] for low, high in zip([0, *borders], borders)]
    return own


def test_alignment_equals_comparing_all_ends(spark, files):
    tokenizer, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    tokenizer.encode_special_tokens = True
    groups = [_groups(text, tokenizer, pieces) for text in TEXTS]
    links = [Counter(pair for group in own for pair in product(*group)) for own in groups]
    counts = Counter(pair for own in links for pair in own)
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(TEXTS)], "doc_id long, text string, n_a string")
    for share in (token_alignment.COMMON_SHARE, 0.01):
        token_alignment.COMMON_SHARE, kept = share, token_alignment.COMMON_SHARE
        found = token_alignment.align(docs.repartition(3), word_bpe.tokenizer_text(files[0]), token_alignment.piece_model(files[1])).collect()
        token_alignment.COMMON_SHARE = kept
        assert len(found) == len(TEXTS)
        for row in found:
            own, linked = groups[row.doc_id], links[row.doc_id]
            written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
            assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if own else ""), TEXTS[row.doc_id]
            assert (row.n_a, row.n_b) == tuple(sum(len(group[side]) for group in own) for side in (0, 1))
            assert (row.n_groups, row.n_links) == (len(own), linked.total())
            assert row.count_sum == sum(n * counts[pair] for pair, n in linked.items())
            assert row.n_best == sum(n for pair, n in linked.items() if counts[pair] == most[pair[0]])


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align(docs, word_bpe.tokenizer_text(files[0]), token_alignment.piece_model(files[1])).count() == 0


def test_groups_of_random_ends():
    chance = random.Random(8)
    for _ in range(300):
        n = chance.randint(1, 60)
        a, b = (sorted({n, *(x for x in range(1, n) if chance.random() < share)}) for share in (0.9, chance.random()))
        inside = token_alignment.inside_groups(a, b)
        assert inside == tuple([i for i, end in enumerate(x) if end not in other] for x, other in ((a, b), (b, a)))


def test_words_are_encoded_once(files):
    aligner = token_alignment.Aligner(word_bpe.tokenizer_text(files[0]), token_alignment.piece_model(files[1]))
    encoded, pieces = [], aligner.pieces

    class Spy:
        def encode(self, texts, **options):
            encoded.extend(texts)
            return pieces.encode(texts, **options)

    aligner.pieces = Spy()
    found = aligner.align(["the cat sat", "the cat sat on the mat"]) + aligner.align(["on the cat"])
    assert [x["n_groups"] for x in found] == [3, 6, 3]
    assert sorted(encoded) == ["cat", "mat", "on", "sat", "the"]
