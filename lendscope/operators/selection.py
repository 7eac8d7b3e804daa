"""Choosing an exact number of lines from the start of an order, without sorting the table.

Which value the cut falls on is found from counts: lines are counted by the
leading bits of their value, the one prefix that holds the cut is counted again
by longer prefixes, and so on until few lines or a single value are left. So the
lines that one task has to rank don't grow with the table.

Lines that share a value (repeated loan numbers, re-sent copies) are
interchangeable, but the cut may fall inside such a group, and the group may be
huge. Its lines are checkpointed, which fixes their partitions and order; each
line's place is its partition's offset within its group plus its position among
the group's lines of that partition. No task handles more than one partition's
share of a group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.session import ensure_checkpoint_dir
from lendscope.sources.tables import bounded_rows, broadcast_if_small

#: Lines of a group that are ranked one by one.
RANKED_LINES = 10_000

#: Each round of counting looks at this many more bits of the values.
PREFIX_BITS = 12

#: Groups whose counts are held at once.
MAX_GROUPS = 100

#: Group and partition offsets that joins may hold in every task.
MAX_OFFSETS = 1_000_000

_ROW_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index


def choose_by_position(lines: DataFrame, quota: Column, group: list[str], flag: str) -> DataFrame:
    """``lines`` plus boolean ``flag``: true for exactly ``quota`` lines of each ``group``."""
    ensure_checkpoint_dir(lines.sparkSession)
    fixed = lines.withColumn("_quota", quota).checkpoint(eager=True)
    # Position of a line among its group's lines in the same checkpoint
    # partition: each window chunk is at most one partition's share of a group.
    chunk = Window.partitionBy(*group, "_pid").orderBy("_mono")
    placed = (
        fixed.withColumn("_mono", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mono", _ROW_BITS))
        .withColumn("_row", F.row_number().over(chunk) - 1)
        .drop("_mono")
    )
    per_part = placed.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_pn"))
    order = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) \
        if group else Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(*group, "_pid", F.coalesce(F.sum("_pn").over(order), F.lit(0)).alias("_off"))
    marked = placed.join(broadcast_if_small(offsets, MAX_OFFSETS), [*group, "_pid"]).withColumn(
        flag, F.col("_off") + F.col("_row") + 1 <= F.col("_quota")
    )
    return marked.drop("_pid", "_row", "_off", "_quota")


@dataclass(frozen=True)
class Cut:
    """Where the chosen lines of a group end: at a prefix of their values, of which ``left`` lines are chosen."""

    prefix: int
    left: int
    lines: int


def _at(counts: dict[int, int], wanted: int) -> Cut:
    for prefix in sorted(counts):
        if wanted < counts[prefix]:
            return Cut(prefix, wanted, counts[prefix])
        wanted -= counts[prefix]
    return Cut(max(counts) + 1, 0, 0)


def prefix_counts(lines: DataFrame, value: Column, shift: int, group: Column) -> dict[object, dict[int, int]]:
    """Lines by group and by what is left of ``value`` without its last ``shift`` bits."""
    rows = lines.groupBy(group.alias("group"), F.shiftright(value, shift).alias("prefix")).count()
    counts: dict[object, dict[int, int]] = {}
    for row in bounded_rows(rows, MAX_GROUPS * ((1 << PREFIX_BITS) + 1), "counts by group and prefix"):
        counts.setdefault(row["group"], {})[row["prefix"]] = row["count"]
    return counts


def _any(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def find_cuts(
    lines: DataFrame, value: Column, group: Column, counts: dict[object, dict[int, int]], wanted: Callable[[int], int], shift: int
) -> tuple[dict[object, Cut], int, DataFrame]:
    """Each group's cut, the number of bits that its prefix lacks, and the lines that have a cut's prefix.

    ``wanted`` gives the number of chosen lines from a group's size; ``counts`` are the ``prefix_counts`` for ``shift``.
    """
    cuts = {name: _at(own, wanted(sum(own.values()))) for name, own in counts.items()}

    def at_cut() -> Column:
        return _any([(group == F.lit(name)) & (F.shiftright(value, shift) == cut.prefix) for name, cut in cuts.items() if cut.left])

    inside = lines.where(at_cut()).checkpoint()
    while shift and any(cut.left and cut.lines > RANKED_LINES for cut in cuts.values()):
        step = min(shift, PREFIX_BITS)
        shift -= step
        finer = prefix_counts(inside, value, shift, group)
        cuts = {name: _at(finer[name], cut.left) if cut.left else Cut(cut.prefix << step, 0, 0) for name, cut in cuts.items()}
        inside = inside.where(at_cut())
    return cuts, shift, inside


def first_shift(low: int, high: int) -> int:
    """The bits to leave out so that few prefixes lie between two values."""
    shift = 0
    while (high >> shift) - (low >> shift) >= 1 << PREFIX_BITS:
        shift += 1
    return shift


def choose_first(
    lines: DataFrame,
    value: Column,
    order: list[Column],
    wanted: Callable[[int], int],
    flag: str,
    group: str | None = None,
    span: tuple[int, int] | None = None,
    counts: dict[object, dict[int, int]] | None = None,
) -> DataFrame:
    """``lines`` plus boolean ``flag``: true for the first ``wanted(size)`` lines of each ``group``.

    Lines are ordered by ``value``, a long that is never null, then by ``order``; lines equal in all of these are
    interchangeable. ``span`` holds all values; without it, they are looked up. ``counts``, if known already, are
    the ``prefix_counts`` for the ``first_shift`` of the span.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    of_group = F.lit(0) if group is None else F.col(group)
    span = span or tuple(lines.agg(F.min(value), F.max(value)).first())
    if span[0] is None:
        return lines.withColumn(flag, F.lit(False))
    shift = first_shift(*span)
    counts = counts or prefix_counts(lines, value, shift, of_group)
    cuts, shift, inside = find_cuts(lines, value, of_group, counts, wanted, shift)

    prefix = F.shiftright(value, shift)
    below = _any([(of_group == F.lit(name)) & (prefix < cut.prefix) for name, cut in cuts.items()])
    at_cut = _any([(of_group == F.lit(name)) & (prefix == cut.prefix) for name, cut in cuts.items() if cut.left])
    settled = lines.where(~at_cut).withColumn(flag, below)

    # Few lines or a single value are left: lines become distinct keys with counts, and only keys are ranked.
    key = F.struct(value.alias("value"), *[x.alias(f"order_{i}") for i, x in enumerate(order)])
    keyed = inside.withColumns({"_group": of_group, "_key": key})
    by_group = Window.partitionBy("_group").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    left = reduce(lambda x, item: F.when(F.col("_group") == F.lit(item[0]), F.lit(item[1].left)).otherwise(x), cuts.items(), F.lit(0))
    keys = keyed.groupBy("_group", "_key").agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(by_group), F.lit(0))
    keys = keys.withColumn("_chosen", F.least(F.greatest(left - before, F.lit(0)), "_n"))
    ranked = keyed.join(keys, ["_group", "_key"])
    whole = ranked.where((F.col("_chosen") == 0) | (F.col("_chosen") == F.col("_n"))).withColumn(flag, F.col("_chosen") > 0)
    parted = choose_by_position(ranked.where((F.col("_chosen") > 0) & (F.col("_chosen") < F.col("_n"))), F.col("_chosen"), ["_group"], flag)
    columns = [*lines.columns, flag]
    return settled.select(columns).union(whole.select(columns)).union(parted.select(columns))
