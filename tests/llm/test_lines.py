import random

from pyspark.sql import functions as F

from lendscope.llm import lines


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _variant(text, edits, chance):
    for _ in range(edits):
        place = chance.randrange(len(text))
        text = text[:place] + chance.choice(["", "x", text[place] + "é"]) + text[place + 1 :]
    return text


def test_banded_distance_equals_plain_one(spark):
    chance = random.Random(5)
    base = ["".join(chance.choice("abé ") for _ in range(chance.randint(1, 30))) for _ in range(200)]
    pairs = [(text, _variant(text, chance.randint(0, 3), chance) if len(text) > 3 else "b") for text in base]
    rows = spark.createDataFrame(pairs, "a string, b string").withColumn("near", lines.within_edits(F.col("a"), F.col("b"), 2))
    assert all(row.near == (_edits(row.a, row.b) <= 2) for row in rows.collect())


def test_lines_equal_brute_force(spark):
    chance = random.Random(9)
    pool = ["".join(chance.choice("abcdefgh ") for _ in range(chance.randint(35, 70))) for _ in range(40)]
    docs = [
        (doc, "\n".join(_variant(chance.choice(pool), chance.choice([0, 0, 1, 2, 4]), chance) for _ in range(chance.randint(1, 6))))
        for doc in range(60)
    ]
    docs += [(100, None), (101, ""), (102, "---\n\n---"), (103, "Short."), (104, "Short."), (105, docs[0][1])]
    found = {row.doc_id: row for row in lines.drop_repeated(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    earlier = []
    for doc, text in docs:
        if text is None:
            assert found[doc].text is None and found[doc].n_lines == 0
            continue
        kept = []
        for line in text.split("\n"):
            letters = any(x.isalpha() for x in line)
            near = any(line == x or (min(len(line), len(x)) >= lines.NEAR_CHARS - 2 and _edits(line, x) <= 2) for x in earlier)
            if not (letters and near):
                kept.append(line)
            if letters:
                earlier.append(line)
        assert found[doc].text == "\n".join(kept), doc


def test_emptied_documents_go_and_columns_stay(spark):
    docs = spark.createDataFrame([(1, "One line.", 3), (2, "One line.", 4), (3, "123", 5)], "doc_id long, text string, n_removed int")
    kept = lines.keep_new_text(docs)
    assert sorted((row.doc_id, row.n_removed) for row in kept.collect()) == [(1, 3), (3, 5)]
    assert lines.drop_repeated(docs.limit(0)).count() == 0
