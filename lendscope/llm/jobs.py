"""Runs of the corpus steps over the tables ``documents``, ``embeddings``, ``benchmark`` and ``pages`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import (
    decontamination,
    language,
    lines,
    ngram_model,
    secret_scan,
    simhash,
    token_alignment,
    token_files,
    vector_codes,
    vectors,
    web_archive,
    word_bpe,
)
from lendscope.llm.shared import stored
from lendscope.sources.tables import broadcast_if_small, read_table

#: The id that ends each document in token files.
END_ID = 2

#: Labels whose errors joins may hold in every task; more are joined by a shuffle.
BROADCAST_LABELS = 200_000


def _tokenizer(name: str, folder: str | None) -> str:
    return word_bpe.tokenizer_text(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def _share(id_column: str, parts: int) -> Column:
    """A repeatable number from 0 to ``parts`` - 1 for each row."""
    return F.crc32(F.col(id_column).cast("string")) % parts


def bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of both tell whether another run agrees."""
    spec = _tokenizer("word_bpe_49k.json", tokenizer_dir)
    found = read_table(spark, data_dir, "documents").select("doc_id", word_bpe.encode_and_decode(F.col("text"), spec).alias("found"))
    return found.select(
        "doc_id",
        F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files and read each document's place, length and checksum back."""
    spec = _tokenizer("byte_bpe_50k.json", tokenizer_dir)
    path = token_files.write(read_table(spark, data_dir, "documents"), spec, END_ID)
    return token_files.read(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest document id among its near-copies."""
    found = simhash.near_copies(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return vectors.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of test items, how much of them, and of which items."""
    found = decontamination.find_passages(F.col("text"), read_table(spark, data_dir, "benchmark"), window_words=10)
    docs = read_table(spark, data_dir, "documents").select("doc_id", found.alias("found"))
    return docs.select(
        "doc_id",
        "found.n_words",
        F.size("found.hits").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _share("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without lines that repeat an earlier one, with the number of its lines and of those removed."""
    found = lines.drop_repeated(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_removed", "text")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive and read each one's record back."""
    return web_archive.read(spark, web_archive.write(read_table(spark, data_dir, "pages")))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log-probability under an n-gram model learnt from four fifths of the documents."""
    held_out = _share("doc_id", 5) == 1
    found = ngram_model.score(read_table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-part code for every vector, its error, and the error of all vectors of its label."""
    codes, books = vector_codes.compress(read_table(spark, data_dir, "embeddings"))
    codes = stored(codes.select("vec_id", "code", "error", "label"), "vector-codes")
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(broadcast_if_small(errors, BROADCAST_LABELS), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.array_join(F.transform("code", lambda x: F.lpad(F.hex(x), 2, "0")), "")).alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.digest(books)).alias("codebooks_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens correspond in every document, and how usual its token pairs are in all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_alignment.piece_model(os.path.join(folder, "piece_bpe_32k.model"))
    found = token_alignment.align(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir), pieces)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, a digest of their places, and all places."""

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long")

    return secret_scan.find(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed("known"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
