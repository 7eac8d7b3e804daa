"""Secrets in texts: known forms, and other strings that look random.

Keys and tokens are drawn at random from an alphabet; what people write isn't.
So every long run of letters, digits and a few signs is tested as if it were
random: whether the kinds of characters are as frequent as in its alphabet, how
often the kind changes from one character to the next, and whether neighbours
are correlated. Each test gives the chance of a result as odd as the string's.

A chance is small for written strings, but now and then for random ones too.
Which strings are set aside as written is therefore decided over the whole
corpus, so that few of them are really random. That is done for each range of
lengths by itself: short strings are harder to tell apart, and would otherwise
set the bar for long ones.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.shared import pieces, stored, unused

#: Kinds of spans, in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Shorter strings are not tested: written and random ones look too much alike.
LEAST_LENGTH = 20
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}")

#: At most this share of the strings set aside as written is random, as expected.
FALSE_SHARE = 0.05

#: Chances are kept as whole numbers, so many to a factor of ten.
_STEPS = 20

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_ALPHABETS = {
    "hex": _DIGITS + _LOWER[:6],
    "upper hex": _DIGITS + _LOWER[:6].upper(),
    "base32": _LOWER.upper() + "234567",
    "base36": _DIGITS + _LOWER,
    "upper base36": _DIGITS + _LOWER.upper(),
    "base64": _LOWER.upper() + _LOWER + _DIGITS + "+/",
    "url base64": _LOWER.upper() + _LOWER + _DIGITS + "-_",
    "any": _LOWER.upper() + _LOWER + _DIGITS + "+/-_",
}


def _kind(letter: str) -> str:
    """Vowels stand apart: written words have too many of them."""
    if not letter.isalpha():
        return "digit or sign"
    return ("upper" if letter.isupper() else "lower") + (" vowel" if letter in "aeiouAEIOU" else "")


class Encoding:
    """An alphabet, and what is expected of strings drawn from it at random."""

    def __init__(self, letters: str):
        self.letters = frozenset(letters)
        self.values = {letter: i - (len(letters) - 1) / 2 for i, letter in enumerate(letters)}
        self.kinds = {letter: _kind(letter) for letter in letters}
        self.shares = {kind: sum(x == kind for x in self.kinds.values()) / len(letters) for kind in set(self.kinds.values())}
        self.same = sum(x * x for x in self.shares.values())
        self.same_three = sum(x**3 for x in self.shares.values())
        self.spread = sum(x * x for x in self.values.values()) / len(letters)

    def chance(self, text: str) -> float:
        """The chance that a random string's oddest of three test results is as odd as that of ``text``."""
        n = len(text)
        kinds = [self.kinds[letter] for letter in text]
        uneven = sum((kinds.count(kind) - n * share) ** 2 / (n * share) for kind, share in self.shares.items())
        free = len(self.shares) - 1
        # The cube root of a chi-squared value is nearly normal.
        even = math.erfc(((uneven / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(4 / (9 * free))) / 2
        changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
        change = 1 - self.same
        # Neighbouring changes share a character, so they aren't independent.
        shared = 1 - 2 * self.same + self.same_three - change**2
        variance = (n - 1) * change * self.same + 2 * (n - 2) * shared
        runs = math.erfc(abs(changes - (n - 1) * change) / math.sqrt(2 * variance))
        values = [self.values[letter] for letter in text]
        products = sum(a * b for a, b in zip(values, values[1:]))
        serial = math.erfc(abs(products) / self.spread / math.sqrt(2 * (n - 1)))
        return min(1.0, 3 * min(even, runs, serial))


_ENCODINGS = {name: Encoding(letters) for name, letters in _ALPHABETS.items()}


def chance_of_random(text: str) -> float | None:
    """The chance of ``text`` if drawn at random from the smallest alphabet that it fits; None for plain numbers.

    Letters alone hardly come from an alphabet of one case and digits, and are tested against that of both cases.
    """
    letters = set(text)
    if letters <= set(_DIGITS + "+/_-"):
        return None
    if text.isalpha():
        return _ENCODINGS["base64"].chance(text)
    return next(x for x in _ENCODINGS.values() if letters <= x.letters).chance(text)


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of secrets of known forms, ordered by start and kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _tested(text: str, known: list[tuple[str, int, int]]) -> list[dict]:
    """All strings long enough to test. Those that overlap a known span count, but are no finds of their own."""
    found, i = [], 0
    known = sorted(known, key=lambda span: span[2])
    for match in _CANDIDATE.finditer(text):
        chance = chance_of_random(match[0])
        if chance is None:
            continue
        start, end = match.span()
        while i < len(known) and known[i][2] <= start:
            i += 1
        new = all(span[1] >= end for span in known[i:])
        oddness = min(300 * _STEPS, math.floor(-_STEPS * math.log10(max(chance, 1e-300))))
        found.append({"start": start, "end": end, "range": (end - start).bit_length(), "oddness": oddness, "new": new})
    return found


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_TESTED = "array<struct<start:int,end:int,range:int,oddness:int,new:boolean>>"


def scan(text: Column) -> Column:
    """A text's ``known`` spans, and all strings ``tested`` for randomness with the oddness of their results."""

    @F.arrow_udf(f"known {_SPANS}, tested {_TESTED}")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        tested = pa.struct([*list(span)[1:], ("range", pa.int32()), ("oddness", pa.int32()), ("new", pa.bool_())])
        for batch in batches:
            rows = []
            for part in pieces([batch]):
                for text in part.to_pylist():
                    known = known_spans(text or "")
                    rows.append({"known": [dict(zip(("kind", "start", "end"), x)) for x in known], "tested": _tested(text or "", known)})
            yield pa.array(rows, pa.struct([("known", pa.list_(span)), ("tested", pa.list_(tested))]))

    return found(text)


def written_from(tested: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, int]:
    """For each range of lengths, the oddness from which strings are set aside as written.

    ``tested`` has the columns ``range`` and ``oddness``. Of n strings, about n times the chance of an oddness are
    random and yet as odd. The lowest oddness is taken at which these are at most ``false_share`` of all that odd.
    """
    counts: dict[int, dict[int, int]] = {}
    for row in tested.groupBy("range", "oddness").count().collect():  # at most 31 ranges of 6,001 values each
        counts.setdefault(row["range"], {})[row["oddness"]] = row["count"]
    least = {}
    for length, by_oddness in counts.items():
        total, seen = sum(by_oddness.values()), 0
        for oddness in sorted(by_oddness, reverse=True):
            seen += by_oddness[oddness]
            if total * 10 ** (-oddness / _STEPS) <= false_share * seen:
                least[length] = oddness
    return least


def find(docs: DataFrame, text_column: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """``docs`` without its text, plus ``known`` and ``spans``: arrays of ``kind``, ``start`` and ``end``.

    ``known`` has the secrets of known forms, ``spans`` these and all other strings that look random. Places count
    code points from 0, ends are exclusive. Spans are ordered by start and kind. A null or empty text has none.
    Columns of these names in ``docs`` are replaced.
    """
    found = unused(docs, "found")
    rows = docs.withColumn(found, scan(F.col(text_column))).drop(text_column, "known", "spans")
    rows = stored(rows, "secrets")
    least = written_from(rows.select(F.explode(f"{found}.tested").alias("x")).select("x.range", "x.oddness"), false_share)
    limits = F.create_map(*[F.lit(x) for item in least.items() for x in item]) if least else None

    def looks_random(x: Column) -> Column:
        if limits is None:
            return x["new"]
        return x["new"] & F.coalesce(x["oddness"] < F.try_element_at(limits, x["range"]), F.lit(True))

    others = F.transform(
        F.filter(F.col(found)["tested"], looks_random),
        lambda x: F.struct(F.lit(KINDS[-1]).alias("kind"), x["start"].alias("start"), x["end"].alias("end")),
    )

    def place(x: Column) -> Column:
        return F.struct(x["start"], F.array_position(F.array(*map(F.lit, KINDS)), x["kind"]))

    def order(a: Column, b: Column) -> Column:
        return F.when(place(a) < place(b), -1).when(place(a) > place(b), 1).otherwise(0)

    return (
        rows.withColumn("known", F.col(found)["known"])
        .withColumn("spans", F.array_sort(F.concat(F.col("known"), others), order))
        .drop(found)
    )
