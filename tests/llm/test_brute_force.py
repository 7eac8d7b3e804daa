"""Steps against plain versions of themselves, on made-up rows, and on tables without rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lendscope.llm import decontamination, lines, ngram_model, simhash, url_lists, vectors, web_archive

WORDS = ["Ab", "b", "c1", "É", "ß", "zz", "the"]


def _text(chance, most):
    return "".join(chance.choice(WORDS) + chance.choice([" ", ", ", "\n", "-", "  "]) for _ in range(chance.randint(0, most)))


def _lower(text):
    return "".join(x.lower() if x < "\x7f" else x for x in text or "")


def test_passages_equal_a_search_of_every_place(spark):
    chance = random.Random(7)
    items = [(f"i{k}", _text(chance, 9)) for k in range(40)] + [("null", None), ("none", "?!")]
    texts = [_text(chance, 60) for _ in range(80)] + [None, "", items[0][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = decontamination.find_passages(F.col("text"), spark.createDataFrame(items, "item_id string, text string"), window_words=4)
    rows = {r.doc_id: r.found for r in docs.select("doc_id", found.alias("found")).collect()}

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))

    for doc, text in enumerate(texts):
        own, hits, holders = words(text), set(), set()
        for item, passage in items:
            row = words(passage)
            size = min(4, len(row))
            for start in range(len(row) - size + 1 if row else 0):
                for place in range(len(own) - size + 1):
                    if own[place : place + size] == row[start : start + size]:
                        hits.update(range(place, place + size))
                        holders.add(item)
        assert (rows[doc].n_words, rows[doc].hits, rows[doc]["items"]) == (len(own), sorted(hits), sorted(holders)), doc


def test_lists_equal_the_newest_publication_at_each_fetch(spark):
    chance = random.Random(8)
    names = ["a.org", "b.a.org", "c.net", "d.c.net", "e.com"]
    lists = [(chance.choice("xy"), chance.randint(1, 9), chance.choice(names)) for _ in range(40)]
    pages = [(i, f"https://{chance.choice(['', 'w.'])}{chance.choice(names)}/p", chance.randint(0, 10)) for i in range(200)]
    found = url_lists.listed_captures(
        spark.createDataFrame(pages, "id int, url string, fetched_at int"),
        spark.createDataFrame(lists, "list string, published_at int, domain string"),
    )
    got = {r.id: r.lists for r in found.collect()}
    for i, url, at in pages:
        host, on = url[8:-2], []
        for name in "xy":
            newest = max((time for other, time, _ in lists if other == name and time <= at), default=None)
            if any((other, time) == (name, newest) and ("." + host).endswith("." + domain) for other, time, domain in lists):
                on.append(name)
        assert got[i] == on, (url, at)


def test_archive_equals_a_dictionary_of_payloads(spark):
    chance = random.Random(9)
    payloads = ["x" * 99, "x" * 100, "é" * 50, "é" * 49 + "x", "", "<p>\r\n" * 30]
    pages = [(i, f"http://{i}/", chance.choice([*payloads, None, f"{i}" * 60])) for i in chance.sample(range(1000), 120)]
    found = web_archive.read(spark, web_archive.write(spark.createDataFrame(pages, "page_id long, url string, html string")))
    first, expected = {}, set()
    for i, _, html in sorted(pages):
        data = (html or "").encode()
        response = first.setdefault(data, i) if len(data) >= 100 else i
        kind = ("response", None) if response == i else ("revisit", response)
        expected.add((i, len(data), hashlib.sha256(data).hexdigest(), *kind))
    rows = found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(rows) == len(pages) and set(map(tuple, rows)) == expected


def test_fingerprints_equal_a_count_of_each_bit(spark):
    chance = random.Random(10)
    texts = [_text(chance, 30) for _ in range(60)] + ["a\x1cb c", "one two", "", None, "same " * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in docs.select("doc_id", simhash.fingerprint(F.col("text")).alias("found")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(texts[row.doc_id]))
        runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        bits = sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))
        assert row.found % (1 << 64) == bits, texts[row.doc_id]


def test_fingerprints_that_no_distance_parts_are_dealt_to_blocks(spark):
    # All codes share twelve bits and are random otherwise, so that most are equally far from any one of them.
    chance = random.Random(11)
    codes = {chance.getrandbits(51) for _ in range(600)}
    codes |= {code ^ 1 << chance.randrange(51) for code in list(codes)[:100]}
    simhash.ensure_checkpoint_dir(spark)
    members = spark.createDataFrame([(1, code, i) for i, code in enumerate(sorted(codes))], "root long, code long, node long")
    parted = simhash._part_large(members, 4, 200)
    assert parted.groupBy("root").count().agg(F.max("count")).first()[0] <= 300
    roots = {}
    for row in parted.collect():
        roots.setdefault(row.root, set()).add(row.code)
    near = [(a, b) for a in codes for b in (a ^ 1 << bit for bit in range(51)) if b in codes]
    assert near and all(any(a in held and b in held for held in roots.values()) for a, b in near)


def test_base_scores_equal_their_formula(spark):
    chance = random.Random(12)
    texts = [_text(chance, 20) for _ in range(50)] + [None, "never seen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = [[*re.findall(r"[^\x20\x09-\x0D]+", _lower(text)), None] for text in texts]
    counts = Counter(word for row in rows[:40] for word in row)
    for row in ngram_model.score(docs, F.col("doc_id") < 40).collect():
        own = rows[row.doc_id]
        base = sum(math.log10((counts[word] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))) for word in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(word in counts for word in own), counts.total())
        assert row.base_score == pytest.approx(base)


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([], "item_id string, text string")
    some = spark.createDataFrame([(1, "some text", "aa")], docs.schema)
    assert simhash.near_copies(docs).count() == simhash.keep_first(docs).count() == 0
    assert ngram_model.score(docs, F.lit(True)).count() == 0
    assert ngram_model.score(some, F.lit(False)).count() == 1
    assert decontamination.drop_contaminated(docs, items).count() == 0
    assert decontamination.drop_contaminated(some, items).count() == 1
    assert vectors.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0
    assert web_archive.read(spark, web_archive.write(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0
    pages = spark.createDataFrame([], "url string, fetched_at int")
    assert url_lists.listed_captures(pages, spark.createDataFrame([], "list string, published_at int, domain string")).count() == 0


def test_pipeline_stage_by_stage(spark, tmp_path):
    # Made-up words of two invented languages, and made-up test items.
    chance = random.Random(13)
    parts = {"aa": ["tion", "ther", "whe", "ing"], "bb": ["öße", "sch", "keit", "über"]}

    def sentence(lang, n=14):
        return " ".join("".join(chance.choices(parts[lang], k=3)) for _ in range(n))

    rows = [(i, "\n".join(sentence(lang) for _ in range(3)), lang, 0) for i, lang in enumerate(["aa", "bb"] * 60)]
    item, footer = sentence("aa", 12), "This footer stands below all of these pages, the same each time"
    rows[10] = (10, rows[10][1] + "\n" + footer, "aa", 0)
    rows[20] = (20, rows[20][1] + "\n" + footer, "aa", 0)
    rows += [(200, None, "aa", 0), (201, "12 34", None, 0), (202, rows[5][1], "bb", 0), (203, sentence("aa") + " " + item, "aa", 0)]
    words = rows[7][1].replace("\n", " ").split()
    rows += [(204, " ".join(words), "bb", 0)]  # the same words without line breaks
    spark.createDataFrame([("t", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, ids int")

    kept, texts = {}, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), f"test-{name}")
        found = docs.collect()
        kept[name], texts[name] = {row.doc_id for row in found}, {row.doc_id: row.text for row in found}
        assert len(found) == len(kept[name])
        assert name == "encoding" or docs.columns == ["doc_id", "text", "lang", "ids"]
    everything = set(range(120))
    assert kept["language"] == everything | {202, 203, 204}
    assert kept["lines"] == everything | {203, 204}
    assert footer in texts["lines"][10] and footer not in texts["lines"][20]
    assert kept["near_copies"] == everything | {203}
    assert kept["decontamination"] == kept["encoding"] == everything
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in found:
        assert row.ids == library.encode(row.text, add_special_tokens=False).ids and row.decoded == library.decode(row.ids, skip_special_tokens=False)
    assert lines.keep_new_text(docs.limit(0)).count() == 0
