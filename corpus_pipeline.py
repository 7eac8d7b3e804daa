"""The corpus pipeline: from raw documents to encoded training text.

Each stage takes the documents that the stage before it kept, as written to
storage. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import decontamination, language, lines, simhash, word_bpe
from lendscope.llm.shared import stored, unused
from lendscope.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language that the labelled ones teach."""
    return language.drop_unknown(docs, language.train(docs))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat earlier ones, and documents that consist of nothing else."""
    return lines.keep_new_text(docs)


def first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return simhash.keep_first(docs)


def clean_of_tests(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the test items in ``benchmark``."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ``ids`` of each text and the ``decoded`` text that they stand for, in place of columns so named."""
    spec = word_bpe.tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = unused(docs, "found")
    both = docs.withColumn(found, word_bpe.encode_and_decode(F.col("text"), spec))
    return both.withColumns({name: F.col(found)[name] for name in ("ids", "decoded")}).drop(found)


STAGES = [
    ("language", known_languages),
    ("lines", new_lines),
    ("near_copies", first_copies),
    ("decontamination", clean_of_tests),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
