"""Merging later status messages into the loans.

Per loan the message with the latest ``as_of`` wins; among messages sharing
it, 'default' beats 'paid-in-full' beats 'current'. The winner is a ``max``
over a (as_of, severity, status) struct: an associative, commutative
reduction, so it aggregates partially on the map side (a loan with millions
of messages never lands whole in one task), ignores arrival order and
repeated messages, and can be applied batch by batch with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions import cleansing as C
from lendscope.functions.text import null_tokens_to_null


def severity(status: Column) -> Column:
    return F.when(status == C.DEFAULT, 2).when(status == C.PAID, 1).otherwise(0)


def message_status(messages: DataFrame) -> DataFrame:
    """(loan_id, as_of, status) with the message's status cleansed."""
    status = C.clean_status(null_tokens_to_null(F.col("LoanStatus")))
    return messages.select("loan_id", "as_of", status.alias("status"))


def winner_struct(as_of: Column, status: Column) -> Column:
    return F.struct(as_of.alias("as_of"), severity(status).alias("severity"), status.alias("status"))


def latest_status(messages: DataFrame) -> DataFrame:
    """(loan_id, as_of, severity, status) of each loan's winning message."""
    m = message_status(messages)
    w = m.groupBy("loan_id").agg(F.max(winner_struct(F.col("as_of"), F.col("status"))).alias("w"))
    return w.select("loan_id", "w.as_of", "w.severity", "w.status")


def apply_latest(loans: DataFrame, latest: DataFrame) -> DataFrame:
    """Loans with status replaced by the winning message's, when there is one."""
    upd = latest.select("loan_id", F.col("status").alias("_new_status"))
    cols = [F.coalesce("_new_status", "status").alias("status") if c == "status" else F.col(c)
            for c in loans.columns]
    return loans.join(upd, "loan_id", "left").select(*cols)


def unknown_loan_messages(messages: DataFrame, loans: DataFrame) -> DataFrame:
    """Messages naming loans absent from the loans table, set aside untouched."""
    return messages.join(loans.select("loan_id"), "loan_id", "left_anti")


def status_history(loans: DataFrame, messages: DataFrame) -> DataFrame:
    """(loan_id, status, valid_from, valid_to): every status a loan has had, in periods without gaps or overlaps.

    The first period has the status in ``loans`` and no start, the last one no end. Messages count from their
    ``as_of``; of those that share it, the most severe counts. One that repeats the status before it begins no
    period. Copies are merged before loans' messages are ordered, so many of them don't gather in one task.
    """
    worst = F.max(F.struct(severity(F.col("status")).alias("severity"), "status")).alias("worst")
    first = loans.groupBy("loan_id").agg(worst).withColumn("as_of", F.lit(None).cast("timestamp_ntz"))
    later = message_status(messages).groupBy("loan_id", "as_of").agg(worst).join(first.select("loan_id"), "loan_id", "left_semi")
    in_order = Window.partitionBy("loan_id").orderBy(F.asc_nulls_first("as_of"))
    rows = first.unionByName(later).select("loan_id", "as_of", "worst.status")
    begins = rows.withColumn("before", F.lag("status").over(in_order)).where(F.col("before").isNull() | (F.col("before") != F.col("status")))
    return begins.select("loan_id", "status", F.col("as_of").alias("valid_from"), F.lead("as_of").over(in_order).alias("valid_to"))


def statuses_as_of(loans: DataFrame, history: DataFrame, moment: Column) -> DataFrame:
    """``loans`` with the status that each had at ``moment``."""
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    current = history.where(began & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    return apply_latest(loans, current)
