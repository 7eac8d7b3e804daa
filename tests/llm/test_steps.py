import gzip
import math
import os
import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendscope.llm import decontamination, language, ngram_model, simhash, token_files, url_lists, vectors, web_archive, word_bpe

TEXTS = [None, "", "  \n", "Don't stop!! <|endoftext|> the the", "aaaaaaa aaaa ÉTÉ Σ 12 ½", "x" * 3000, "tab\tand\x1cseparator  end "]


@pytest.fixture
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def _tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return word_bpe.tokenizer_text(path), Tokenizer.from_file(path)


def test_bpe_equals_the_library(docs):
    spec, library = _tokenizer("word_bpe_49k.json")
    rows = docs.select("doc_id", word_bpe.encode(F.col("text"), spec).alias("found")).withColumn("text", word_bpe.decode(F.col("found"), spec))
    for row in rows.collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.found == ids and row.text == library.decode(ids, skip_special_tokens=False)
    both = docs.select("doc_id", word_bpe.encode_and_decode(F.col("text"), spec).alias("both")).select("doc_id", "both.*")
    assert sorted(map(tuple, both.collect())) == sorted((row.doc_id, row.found, row.text) for row in rows.collect())


def test_forgotten_words_are_encoded_again(monkeypatch):
    spec, library = _tokenizer("word_bpe_49k.json")
    monkeypatch.setattr(word_bpe, "MEMO_ENTRIES", 40)
    encoder, chance = word_bpe.WordEncoder(spec), random.Random(2)
    for _ in range(60):
        text = " ".join("".join(chance.choices("aeiourst!", k=chance.randint(1, 5))) for _ in range(12)) + " <|endoftext|>"
        assert encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files_give_ids_and_places_back(spark, docs):
    spec, library = _tokenizer("byte_bpe_50k.json")
    start = 0
    for row in token_files.read(spark, token_files.write(docs, spec, 2)).orderBy("doc_id").collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert token_files.read(spark, token_files.write(docs.limit(0), spec, 2)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 5, 70_000])
def test_packing_round_trip(n):
    ids = np.random.default_rng(n).integers(0, 70_000, n).astype("<u4")
    assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def _groups(codes, most):
    least = {i: i for i in range(len(codes))}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(range(len(codes)), 2):
            if bin(codes[a] ^ codes[b]).count("1") <= most and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


@pytest.mark.parametrize("root_rows", [10, simhash.ROOT_ROWS])
def test_links_connect_what_all_pairs_connect(spark, root_rows):
    chance = random.Random(3)
    codes = [chance.getrandbits(63) for _ in range(40)]
    for code in codes[:25]:
        for _ in range(4):
            codes.append(code ^ sum(1 << bit for bit in chance.sample(range(63), chance.randint(1, 7))))
    codes = list(dict.fromkeys(codes))
    rows = spark.createDataFrame(list(zip(codes, range(len(codes)))), "code long, node long")
    simhash.ensure_checkpoint_dir(spark)
    found = {r.node: r.component for r in simhash.components(simhash.links(rows, 4, root_rows)).collect()}
    assert {i: found.get(i, i) for i in range(len(codes))} == _groups(codes, 4)


def test_first_copies_of_rows_without_or_with_repeated_ids(spark):
    # Made-up texts.
    rows = [(None, "one of a kind"), (None, "same words here"), (1, "same words here"), (2, "same words here"), (3, "told twice"), (3, "told twice")]
    found = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, "one of a kind"), (0, "same words here"), (1, "same words here"), (3, "told twice")]


def test_ties_of_large_leaves(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 8)
    chance = np.random.default_rng(4)
    codes = np.concatenate([chance.integers(0, 1 << 63, 60), (1 << chance.integers(0, 60, 40))]).astype(np.uint64)
    least = list(range(100))
    ties = [(int(x), int(y)) for a, b in simhash._ties(codes, np.arange(100), 4) for x, y in zip(a, b)]
    for _ in range(100):
        for a, b in ties:
            least[a] = least[b] = min(least[a], least[b])
    assert dict(enumerate(least)) == _groups(codes.tolist(), 4)


def test_nearest_vectors_and_odd_rows(spark):
    chance = np.random.default_rng(1)
    rows = [(i, chance.standard_normal(16).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (302, None), (303, [0.0] * 16), (304, [float("nan")] * 16), (305, [None] * 16)]
    found = vectors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, query_block=4)
    usable = np.array([v for _, v in rows[:302]])
    unit = usable / np.linalg.norm(usable, axis=1, keepdims=True)
    got = {(r.query_id, r["rank"]): r.vec_id for r in found.collect()}
    for query in range(0, 301, 50):
        scores = np.round(unit @ unit[query], 12)
        best = [i for i in np.lexsort((np.arange(302), -scores)) if i != query][:5]
        assert [got[query, k] for k in range(1, 6)] == best


def test_passages(spark):
    item = "one two three four five six seven eight nine ten eleven"
    tests = spark.createDataFrame([("b", item), ("a", "rare words"), (None, None)], "item_id string, text string")
    texts = ["x " + item.upper() + " y", "rare, words!", "one two three", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.found for r in docs.select("doc_id", decontamination.find_passages(F.col("text"), tests).alias("found")).collect()}
    assert found[0].hits == list(range(1, 12)) and found[0]["items"] == ["b"]
    assert found[1].hits == [0, 1] and found[1]["items"] == ["a"]
    assert not found[2].hits and found[3].n_words == found[4].n_words == 0
    assert decontamination.cut_passages(texts[0], found[0].hits) == "x  y"
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, tests).collect()) == [2, 3, 4]


def test_lists_hold_between_publications(spark):
    # Made-up lists for the test.
    lists = spark.createDataFrame(
        [("spam", 1, "bad.org"), ("spam", 2, "other.org"), ("spam", 3, "bad.org"), ("spam", None, "x.org")], "list string, published_at int, domain string"
    )
    pages = [("http://a.BAD.org:80/x", time) for time in range(5)] + [(None, 1), ("http://notbad.org/", 1)]
    found = url_lists.listed_captures(spark.createDataFrame(pages, "url string, fetched_at int"), lists)
    listed = sorted((r.url, r.fetched_at) for r in found.collect() if r.lists)
    assert found.count() == 7 and [time for _, time in listed] == [1, 3, 4]


def test_languages(spark):
    # Made-up words of two invented languages.
    chance = random.Random(2)
    words = {"aa": ["tion", "ther", "wh", "ing"], "bb": ["öße", "sch", "keit", "über"]}
    rows = [(" ".join("".join(chance.choices(words[lang], k=2)) for _ in range(12)), lang) for lang in words for _ in range(60)]
    docs = spark.createDataFrame([*rows, (None, "aa"), ("123", "bb"), ("wh", None)], "text string, lang string")
    model = language.train(docs)
    right = [model.predict(text)[0] == lang for text, lang in rows]
    assert sum(right) >= 0.95 * len(right)
    assert model.predict(None) == model.predict("12 %") == model.predict("½ ² ①") == ("und", 0.0)
    assert language.train(docs.limit(0)).predict("wh") == ("und", 0.0)


def test_wrong_labels_leave_the_threshold_above_chance(spark):
    # Made-up words of four invented languages; one text in fifty has a wrong label on purpose.
    chance = random.Random(4)
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno", "dd": "pqrst"}
    rows = [
        (" ".join("".join(chance.choices(known, k=4)) for _ in range(12)), "aa" if i % 50 == 0 else lang)
        for lang, known in letters.items()
        for i in range(200)
    ]
    assert language.train(spark.createDataFrame(rows, "text string, lang string")).least > 1 / len(letters)


def test_archive_restores_records(spark):
    page = "<p>" + "é" * 60
    pages = [(1, "http://a/\r\nX: y", "short"), (2, None, "short"), (3, "http://b/", page), (4, "http://c/", page), (5, "http://d/", None)]
    path = web_archive.write(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = {r.page_id: r for r in web_archive.read(spark, path).collect()}
    assert [rows[i].record_type for i in range(1, 6)] == ["response"] * 3 + ["revisit", "response"] and rows[4].refers_to == 3
    assert {r.page_id: r.payload.decode() for r in web_archive.restore(spark, path).collect()} == {i: html or "" for i, _, html in pages}
    # The files themselves hold five records: four with their own payload, and the revisit without one.
    files = b"".join(gzip.decompress(file.read_bytes()) for file in sorted(Path(path).glob("*.gz")))
    assert files.count(b"WARC/1.1\r\n") == 5 and files.count(b"short\r\n\r\n") == 2 and files.count(page.encode()) == 1


def test_archive_files_keep_any_payload(spark):
    # Made-up pages: line breaks at all places and across the reader's buffers, and an archive's record within a page.
    chance = random.Random(4)
    record = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = ["a\r\n", "a\r\n\r\n", "\r\n", "\r", record, record * 20, "a\r"] + ["".join(chance.choices("\r\n\r\na", k=k)) for k in (9, 200, 300_000)]
    rows = [(i, f"http://{i}/", html) for i, html in enumerate(pages)]
    for parts in (1, 5):
        path = web_archive.write(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(parts))
        assert {r.page_id: r.payload.decode() for r in web_archive.restore(spark, path).collect()} == dict(enumerate(pages))
        assert {r.page_id: r.payload_bytes for r in web_archive.read(spark, path).collect()} == {i: len(html) for i, html in enumerate(pages)}


def _chances(texts, order):
    """Reads from left to right: the probability of a word after a history, by counts of all n-grams."""
    rows = [ngram_model.tokens(text) for text in texts]
    counts = Counter(tuple(row[i : i + size]) for row in rows for size in range(1, order + 1) for i in range(len(row) - size + 1))
    words = [gram[0] for gram in counts if len(gram) == 1]
    total = sum(map(len, rows)) + 0.5 * (len(words) + 1)

    def chance(history, word):
        if not history:
            return (counts[word,] + 0.5) / total
        arcs = [x for x in words if counts[*history, x] >= 2]
        if word in arcs:
            return (counts[*history, word] - 0.5) / counts[history]
        left = 1 - sum(chance(history, x) for x in arcs)
        return chance(history[1:], word) * left / (1 - sum(chance(history[1:], x) for x in arcs))

    return words, chance


@pytest.mark.parametrize(("order", "read", "most_tasks"), [(2, 500_000, 1 << 14), (2, 50, 1 << 14), (3, 50, 3)])
def test_scores_equal_reading_from_left_to_right(spark, monkeypatch, order, read, most_tasks):
    monkeypatch.setattr(ngram_model, "READ", read)
    monkeypatch.setattr(ngram_model, "MOST_TASKS", most_tasks)
    # Made-up texts of single letters.
    choice = random.Random(5)
    texts = [" ".join(choice.choices("abcdefgh", range(1, 9), k=choice.randint(0, 12))) for _ in range(40)]
    words, chance = _chances(texts[:30], order)
    for history in [(), (b"h",), (b"g", b"h")][:order]:
        assert sum(chance(history, word) for word in words) + chance(history, b"new") == pytest.approx(1)
    texts += ["h new h", "new"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in ngram_model.score(docs, F.col("doc_id") < 30, order=order).collect()}
    for i, text in enumerate(texts):
        row = ngram_model.tokens(text)
        expected = sum(math.log10(chance(tuple(row[max(0, k - order + 1) : k]), word)) for k, word in enumerate(row))
        assert found[i] == pytest.approx(expected)


def test_words_depend_on_the_four_before_them(spark):
    # Made-up texts: only the first word tells the last one.
    texts = ["a x y z b", "c x y z d"] * 5 + ["a x y z d"]
    _, chance = _chances(texts[:10], 5)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in ngram_model.score(docs, F.col("doc_id") < 10).collect()}
    for i, text in enumerate(texts):
        row = ngram_model.tokens(text)
        assert found[i] == pytest.approx(sum(math.log10(chance(tuple(row[max(0, k - 4) : k]), word)) for k, word in enumerate(row)))
    assert found[0] > found[10] + 1


def test_pairs_that_occur_twice_count_in_a_large_corpus(spark):
    # Made-up words: "left right" is two of 300,000 pairs.
    filler = " ".join(f"w{i % 1000}" for i in range(3000))
    rows = [(i, filler) for i in range(100)] + [(100, "left right"), (101, "left right"), (102, "left w1")]
    found = {r.doc_id: r for r in ngram_model.score(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).collect()}
    assert found[100].score > found[100].base_score + 4


def test_scores_of_odd_texts(spark):
    texts = ["A b a b", "a b c", None, "", "z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in ngram_model.score(docs, F.col("doc_id") < 4).collect()}
    assert rows[4].n_known == 1 and rows[2].n_tokens == 1 and rows[0].train_tokens == 11
    assert rows[0].score > rows[0].base_score


def test_copies_of_a_text_count_once_in_training(spark):
    # Made-up texts; one of them makes up most of the table.
    rows = [(f"word{i} other", "aa") for i in range(40)] + [("same text", "aa")] * 2000 + [("zzz xxx", "bb")]
    sample = language._sample(spark.createDataFrame(rows, "text string, lang string"), 100)
    assert len(sample) == 42


def test_long_ngrams_are_counted_only_where_they_can_occur_twice(spark, monkeypatch):
    kept = []
    store = ngram_model._stored

    def spied(df, name):
        kept.append(store(df, name))
        return kept[-1]

    monkeypatch.setattr(ngram_model, "_stored", spied)
    # Made-up texts: of all pairs of words, only "a b" and "b c" occur twice.
    texts = ["a b c d", "a b c e", "f g h i", "i h g f"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert ngram_model.score(docs.coalesce(1), F.lit(True), order=3).count() == 4
    asked = [row for df in kept if "n" in df.columns for row in df.where("size = 3 and n is not null").collect()]
    assert asked and sum(len(ngram_model._from_planes(row.n, "int64")) for row in asked) == 1


@pytest.mark.parametrize("order", [1, 2, 4])
def test_texts_are_read_word_by_word_along_the_arcs(order):
    chance = np.random.default_rng(5)
    lengths = np.array([1, 3, 70_000, 2, 40_000, 1])
    arcs, failures = (-chance.random((order, lengths.sum())) for _ in range(2))
    expected, at = [], 0
    for length in lengths:
        state, steps = 0, []
        for i in range(at, at + length):
            reads = chance.integers(0, state + 1)
            arcs[reads + 1 :, i] = np.nan
            steps += [*failures[reads + 1 : state + 1, i], arcs[reads, i]]
            state = min(reads + 1, order - 1)
        expected.append(math.fsum(steps))
        at += length
    found = ngram_model._read(lengths, list(arcs), list(failures))
    assert isinstance(found, np.ndarray) and found.tolist() == pytest.approx(expected, rel=1e-12)
