"""URL lists as they stood when each page was fetched.

A list is published again and again; an entry holds from the publication that
has it until the next one of that list that doesn't. Pages are judged by the
entries that held at their own fetch time, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.shared import unused
from lendscope.sources.tables import broadcast_if_small

#: Validity intervals that joins may hold in every task; more are joined by a shuffle.
BROADCAST_ROWS = 200_000


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port or a closing dot; null if it has none."""
    found = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.regexp_replace(found, r"\.$", ""), F.lit(""))


def domains(url: Column) -> Column:
    """The host and every domain above it: a.b.org, b.org, org."""
    labels = F.split(host(url), r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity(publications: DataFrame) -> DataFrame:
    """Intervals ``list``, ``domain``, ``valid_from``, ``valid_to`` from rows ``list``, ``published_at``, ``domain``.

    ``valid_to`` is when the entry was first missing, or null while it still holds. An entry that comes back has
    a new interval. Rows with nulls are no entries; repeated rows count once.
    """
    rows = publications.select("list", "published_at", F.lower(F.trim("domain")).alias("domain")).dropna().distinct()
    times = rows.select("list", "published_at").distinct()
    by_list = Window.partitionBy("list").orderBy("published_at")
    numbered = times.select(
        "list", "published_at", F.row_number().over(by_list).alias("number"), F.lead("published_at").over(by_list).alias("next_at")
    )
    by_entry = Window.partitionBy("list", "domain").orderBy("number")
    runs = rows.join(numbered, ["list", "published_at"]).withColumn("run", F.col("number") - F.row_number().over(by_entry))
    return runs.groupBy("list", "domain", "run").agg(
        F.min("published_at").alias("valid_from"),
        F.max_by("next_at", "number").alias("valid_to"),
    ).drop("run")


def listed_captures(captures: DataFrame, publications: DataFrame, url_column: str = "url", time_column: str = "fetched_at") -> DataFrame:
    """``captures`` with ``lists``: the sorted names of the lists that had the page's host or a domain above it.

    A page without a host or fetch time is on no list. All rows and columns of ``captures`` come back; a column
    named ``lists`` is replaced. Pages are first reduced to their distinct hosts and times, so that a host with
    many pages is looked up once for each time.
    """
    at, name = unused(captures, "looked_up_at"), unused(captures, "looked_up_host")
    pages = captures.drop("lists").withColumns({name: host(F.col(url_column)), at: F.col(time_column)})
    wanted = pages.select(F.col(name).alias("host"), F.col(at).alias("at")).dropna().distinct()
    intervals = broadcast_if_small(validity(publications), BROADCAST_ROWS)
    found = (
        wanted.withColumn("domain", F.explode(domains(F.concat(F.lit("http://"), F.col("host")))))
        .join(intervals, "domain")
        .where("valid_from <= at AND (valid_to IS NULL OR at < valid_to)")
        .groupBy(F.col("host").alias(name), F.col("at").alias(at))
        .agg(F.array_sort(F.collect_set("list")).alias("lists"))
    )
    none = F.array().cast("array<string>")
    return pages.join(found, [name, at], "left").withColumn("lists", F.coalesce("lists", none)).drop(name, at)
