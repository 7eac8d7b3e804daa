"""Removal of lines that repeat an earlier line, exactly or up to a few edits.

Two lines within k edits share a segment when one is cut into k+1: k edits
cannot touch them all. So each distinct line is indexed by its segments, with
its length and the segment's number, and looked up by those of its substrings
that could be such a segment of an equally long or shorter line. Lines that
meet, and whose letter counts are close, are verified by a banded edit distance
whose band is a few bits of an integer.

Everything is built of DataFrame functions. Copies of a line count once before
any lookup, and only lines that share a key with another go on to form pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.shared import stored, unused
from lendscope.sources.tables import broadcast_if_small

#: Shorter lines must match exactly: a few edits make another line of them.
NEAR_CHARS = 30

#: Up to 32 characters whose counts tell most lines apart before their texts are compared.
COUNTED_LETTERS = "abcdefghijklmnopqrstuvwxyz ,.-'T"

#: Lines that joins may hold in every task; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def _segment(length: Column, number: int, segments: int) -> tuple[Column, Column]:
    """Start, from 0, and size of a segment; the last ones take what doesn't divide evenly."""
    size = F.floor(length / segments).cast("int")
    short = segments - length % segments
    return size * number + F.greatest(F.lit(0), number - short), size + (F.lit(number) >= short).cast("int")


def _keys(line: Column, length: Column, edits: int) -> Column:
    """Hashes under which a line looks others up; the first ``edits`` + 1 are those under which it is indexed."""

    def key(shorter: int, number: int, shift: int) -> Column:
        start, size = _segment(length - shorter, number, edits + 1)
        return F.xxhash64(length - shorter, F.lit(number), F.substring(line, start + shift + 1, size))

    # Edits before a segment can shift it by as many places; those after it must make up for the rest.
    wanted = [
        (shorter, number, shift)
        for shorter in range(edits + 1)
        for number in range(edits + 1)
        for shift in range(-number, number + 1)
        if abs(shift - shorter) <= edits - number
    ]
    # A line's own segments are also looked up, for lines of the same length.
    return F.array(*[key(*place) for place in sorted(wanted, key=lambda place: (place[0], place[2]) != (0, 0))])


def _letter_counts(line: Column) -> Column:
    """How often a line has each counted letter, modulo 4, as pairs of bits.

    The pairs 00, 01, 11 and 10 follow each other, so that counts that are one apart differ in one bit.
    """
    total = F.lit(0).cast("long")
    for i, letter in enumerate(COUNTED_LETTERS):
        count = (F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit("")))).bitwiseAND(F.lit(3))
        total = total.bitwiseOR(F.shiftleft(count.bitwiseXOR(F.shiftright(count, 1)).cast("long"), 2 * i))
    return total


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether at most ``edits`` insertions, deletions and replacements of characters turn ``a`` into ``b``.

    After each character of ``a``, bit j of the e-th number tells whether e edits can have used up
    j - ``edits`` characters more of ``b`` than of ``a``.
    """
    band = (1 << 2 * edits + 1) - 1

    def equal(other: Column, letter: Column, place: Column) -> Column:
        bits = [
            F.when(F.get(other, place + j - edits) == letter, F.lit(1 << j)).otherwise(F.lit(0)) for j in range(2 * edits + 1)
        ]
        total = bits[0]
        for bit in bits[1:]:
            total = total + bit
        return total

    def step(state: Column, match: Column) -> Column:
        now = [state["e0"].bitwiseAND(match)]
        for e in range(1, edits + 1):
            before = state[f"e{e - 1}"]
            kept = state[f"e{e}"].bitwiseAND(match)
            now.append(
                kept.bitwiseOR(before).bitwiseOR(F.shiftright(before, 1)).bitwiseOR(F.shiftleft(now[-1], 1)).bitwiseAND(F.lit(band))
            )
        return F.struct(*[x.alias(f"e{e}") for e, x in enumerate(now)])

    start = F.struct(*[F.lit(((1 << e + 1) - 1) << edits & band).alias(f"e{e}") for e in range(edits + 1)])
    more = F.char_length(b) - F.char_length(a)

    def reached(state: Column) -> Column:
        every = state["e0"]
        for e in range(1, edits + 1):
            every = every.bitwiseOR(state[f"e{e}"])
        return every.bitwiseAND(F.call_function("shiftleft", F.lit(1), more + edits)) != 0

    # The array around the letters of ``b`` binds them, so that they are split once and not for each letter of ``a``.
    both = F.transform(F.array(F.split(b, "")), lambda other: F.transform(F.split(a, ""), lambda x, i: equal(other, x, i)))
    letters = F.element_at(both, 1)
    return (F.abs(more) <= edits) & F.aggregate(letters, start, step, reached)


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``doc``, ``place`` and ``line`` of all lines with a letter."""
    lines = docs.select(F.col(id_column).alias("doc"), F.posexplode(F.split(text_column, "\n")).alias("place", "line"))
    return lines.where(F.col("line").rlike(r"\p{L}"))


def repeated_lines(docs: DataFrame, edits: int = 2, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Where each distinct line stands first, and which of these places hold a near-copy of an earlier line."""
    lines = _lines(docs, id_column, text_column)
    named = lines.select(F.xxhash64("line").alias("name"), "line", F.struct("doc", "place").alias("first"))
    firsts = named.groupBy("name", "line").agg(F.min("first").alias("first"))
    firsts = stored(firsts.withColumn("length", F.char_length("line")), "lines")
    long = firsts.where(F.col("length") >= NEAR_CHARS - edits)
    keys = long.select("name", F.posexplode(_keys(F.col("line"), F.col("length"), edits)).alias("number", "key"))

    # Most lines meet no other. Whether a key is shared shows without forming pairs.
    users = keys.groupBy("key").agg(F.min("name").alias("one"), F.max("name").alias("other"), F.min("number").alias("number"))
    shared = stored(users.where((F.col("one") != F.col("other")) & (F.col("number") <= edits)).select("key"), "line-keys")
    meeting = stored(keys.join(broadcast_if_small(shared, BROADCAST_ROWS), "key"), "line-meetings")
    names = stored(meeting.select("name").distinct(), "line-names")
    texts = firsts.join(broadcast_if_small(names, BROADCAST_ROWS), "name").withColumn("counts", _letter_counts(F.col("line")))
    texts = stored(texts, "line-texts")

    def side(x: str, rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select(F.col("name").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in columns])

    described = meeting.join(texts.select("name", "length", "counts"), "name")
    indexed = side("a", described.where(F.col("number") <= edits), "key", "length", "counts")
    wanted = side("b", described, "key", "length", "counts")
    more = F.col("length_b") - F.col("length_a")
    # A replacement changes at most two counts, by one each. An insertion changes one, and there are at least as
    # many of these as the longer line has more characters.
    alike = more + F.bit_count(F.col("counts_a").bitwiseXOR(F.col("counts_b"))) <= 2 * edits
    # Equally long lines look each other up, so one direction is enough.
    once = (more > 0) | (more == 0) & (F.col("a") < F.col("b"))
    pairs = indexed.join(wanted, (F.col("key_a") == F.col("key_b")) & once & alike)
    met = stored(pairs.select("a", "b").distinct(), "line-pairs")
    near = met.join(side("a", texts, "first", "line"), "a").join(side("b", texts, "first", "line"), "b")
    later = near.where(within_edits(F.col("line_a"), F.col("line_b"), edits)).select(F.greatest("first_a", "first_b").alias("first"))
    return firsts.select("first"), later.distinct()


def drop_repeated(docs: DataFrame, edits: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without lines that repeat an earlier one, plus ``n_lines`` and ``n_removed``.

    Lines are ordered by document id and place; of equal lines the first stays, and it goes as well if an earlier
    line is within ``edits`` edits and both have some 30 characters. Lines without a letter stay. Documents keep
    their row even if nothing is left; a null text stays null. Rows that share an id are taken for copies of one
    document; rows without an id stay as they are.
    """
    firsts, later = repeated_lines(docs, edits, id_column, text_column)
    kept, doc = unused(docs, "kept_places"), unused(docs, "kept_doc")
    places = (
        firsts.join(later, "first", "left_anti")
        .groupBy(F.col("first.doc").alias(doc))
        .agg(F.collect_set("first.place").alias(kept))
    )
    lines = F.split(text_column, "\n")
    stay = F.filter(
        lines,
        lambda line, place: F.col(id_column).isNull() | ~line.rlike(r"\p{L}") | F.coalesce(F.array_contains(F.col(kept), place), F.lit(False)),
    )
    texts = docs.drop("n_lines", "n_removed").join(places, F.col(id_column) == F.col(doc), "left").withColumn(kept, stay)
    count = F.coalesce(F.size(lines), F.lit(0))
    return (
        texts.withColumn("n_lines", F.when(F.col(text_column).isNull(), 0).otherwise(count))
        .withColumn("n_removed", F.when(F.col(text_column).isNull(), 0).otherwise(count - F.size(kept)))
        .withColumn(text_column, F.array_join(kept, "\n"))
        .drop(kept, doc)
    )


def keep_new_text(docs: DataFrame, edits: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without repeated lines and without documents of which no line with a letter is left."""
    counts = ("n_lines", "n_removed")
    own = {name: unused(docs, f"own_{name.lower()}") for name in docs.columns if name.lower() in counts}
    found = drop_repeated(docs.withColumnsRenamed(own), edits, id_column, text_column)
    kept = found.where((F.col("n_removed") == 0) | F.col(text_column).rlike(r"\p{L}")).drop(*counts)
    return kept.withColumnsRenamed({new: old for old, new in own.items()}).select(*docs.columns)
