import pytest
from pyspark.sql import functions as F

from lendscope.operators import selection
from lendscope.operators.selection import choose_by_position, find_cuts


def test_exact_quota_per_group(spark):
    # Made-up lines: three groups of identical copies spread over many partitions.
    rows = [("a", 10)] * 1000 + [("b", 0)] * 300 + [("c", 250)] * 250
    df = spark.createDataFrame(rows, "g string, quota int").repartition(13)
    chosen = choose_by_position(df, F.col("quota"), ["g"], "pick")
    got = {r["g"]: (r["n"], r["picked"]) for r in chosen.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("pick").alias("picked")).collect()}
    assert got == {"a": (1000, 10), "b": (300, 0), "c": (250, 250)}


def test_without_groups(spark):
    df = spark.range(0, 5000).repartition(7)
    chosen = choose_by_position(df, F.lit(1234), [], "pick")
    assert chosen.where("pick").count() == 1234
    assert chosen.count() == 5000


@pytest.mark.parametrize("copies", [0, 5000])
@pytest.mark.parametrize("size", [2000, 40_000])
def test_few_lines_are_ranked_however_large_the_table(spark, monkeypatch, size, copies):
    # Made-up numbers: most lie close together, a few far away, and one is repeated at the cut.
    monkeypatch.setattr(selection, "RANKED_LINES", 50)
    monkeypatch.setattr(selection, "PREFIX_BITS", 5)
    numbers = [*range(10**9, 10**9 + size), -5, 3, 1 << 62]
    cut = size // 3
    numbers += [sorted(numbers)[cut]] * copies
    lines = spark.createDataFrame([(x, x % 2) for x in numbers], "number long, odd int").repartition(7)
    value, ranked = F.col("number"), []
    monkeypatch.setattr(selection, "find_cuts", lambda *args: ranked.append(find_cuts(*args)) or ranked[-1])
    chosen = selection.choose_first(lines, value, [], lambda n: min(n, cut + 10), "first")
    assert sorted(row.number for row in chosen.where("first").collect()) == sorted(numbers)[: cut + 10]
    assert chosen.count() == len(numbers)
    assert ranked[0][2].select("number").distinct().count() <= 50


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_first_lines_of_each_group(spark, share):
    lines = spark.createDataFrame([(x * 37 % 1000, x % 3) for x in range(1000)], "number long, third int")
    chosen = selection.choose_first(lines, F.col("number"), [], lambda n: int(n * share), "first", group="third")
    for third in range(3):
        own = sorted(x * 37 % 1000 for x in range(1000) if x % 3 == third)
        found = chosen.where((F.col("third") == third) & F.col("first")).collect()
        assert sorted(row.number for row in found) == own[: int(len(own) * share)]
    assert selection.choose_first(lines.limit(0), F.col("number"), [], lambda n: n, "first").count() == 0
