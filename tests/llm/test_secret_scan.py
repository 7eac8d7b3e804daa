import random
import re

import pytest

from lendscope.llm import secret_scan

# All credentials here are made up for the test.
_CHANCE = random.Random(6)
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _drawn(letters, size):
    return "".join(_CHANCE.choices(letters, k=size))


def _plain(text):
    """Spans of known forms, by trying every place in turn."""
    spans = []
    key = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?""")
    place = 0
    while place < len(text):
        found = key.match(text, place)
        end = found.end() if found else place
        while found and end < len(text) and text[end] in _BASE64 + "_.=-":
            end += 1
        if found and end > found.end():
            if end - found.end() >= 8:
                spans.append(("assign", place, end))
            place = end
        else:
            place += 1
    for kind, letters, head, least in (("access", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "AKIA", 16), ("hex", "0123456789abcdef", "", 32)):
        place = 0
        while place < len(text):
            end = place + len(head) if text.startswith(head, place) else place
            while (end > place or not head) and end < len(text) and text[end] in letters:
                end += 1
            if end - place >= least:
                spans.append((kind, place, end))
            place = max(end, place + 1)
    return sorted(spans, key=lambda x: (x[1], ("assign", "access", "hex").index(x[0])))


def test_known_forms_equal_a_plain_search():
    parts = ["password", "PassWord ", "token", "api_key", "APIKEY", ":", "=", " ", '"', "'", "é", "AKIA", "AKIAB2C3", "x", "0123456789abcdef", "abcdefgh", ".", "ſ"]
    for _ in range(3000):
        text = _drawn(parts, _CHANCE.randint(0, 12))
        assert secret_scan.known_spans(text) == _plain(text), text


def test_chances_of_random_strings_are_even():
    for letters in ("0123456789abcdef", _BASE64):
        chances = [secret_scan.chance_of_random(_drawn(letters, 40)) for _ in range(2000)]
        for limit in (0.5, 0.1, 0.01):
            assert sum(x is not None and x <= limit for x in chances) / 2000 < 1.5 * limit + 0.005


def test_written_strings_are_left_alone_and_random_ones_found(spark):
    written = [
        "internationalization", "getElementByIdFromCacheOld", "version-2024-release-notes", "user_profile_image_url_https",
        "Rechtsschutzversicherungsgesellschaften", "path/to/some/file/name", "12345678901234567890", "WITHOUTWARRANTYOFANYKIND", "=" * 40, "z" * 50,
    ]
    rows = [(i, f"See {word} or so.") for i, word in enumerate(written)]
    drawn = {100 + i: _drawn(_BASE64, size) for i, size in enumerate([24, 32, 40, 64] * 50)}
    rows += [(i, f"é {text}!") for i, text in drawn.items()] + [(500, None), (501, ""), (502, "x " * 200_000), (502, f"token={_drawn('abcdef01', 40)}")]
    found = secret_scan.find(spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, spans string"))
    spans = [(row.doc_id, [tuple(span) for span in row.spans]) for row in found.collect()]
    assert len(spans) == len(rows)
    assert not [i for i, own in spans if own and i < 100 or own and i in (500, 501)]
    right = [own == [("random", 2, 2 + len(drawn[i]))] for i, own in spans if i in drawn]
    assert sum(right) >= 0.95 * len(right)
    assert sorted(own for i, own in spans if i == 502) == [[], [("assign", 0, 46), ("hex", 6, 46)]]


def test_no_documents(spark):
    assert secret_scan.find(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("oddness", [0, 40])
def test_a_lone_string_is_set_aside_by_its_own_chance(spark, oddness):
    tested = spark.createDataFrame([(5, oddness)], "range int, oddness int")
    assert secret_scan.written_from(tested) == ({5: 40} if oddness else {})
