"""Portable model documents.

A model is saved as one JSON object: the intercept, coefficients by feature
name, the numeric features' center and spread and, for a fitted model, its
category vocabulary. Scoring from a reloaded document needs no ML runtime:
it is the plain column expression of ``lendscope.functions.scoring``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.functions.scoring import INTERCEPT, ModelParams
from lendscope.sources.exports import write_json_object

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefficients", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("numeric", T.MapType(T.StringType(), T.StructType([
        T.StructField("center", T.DoubleType()),
        T.StructField("spread", T.DoubleType()),
    ]))),
    T.StructField("categories", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
])


def document_from_table(model: DataFrame) -> DataFrame:
    """One-row document from a (feature, coefficient, center, spread) table."""
    f = F.col("feature")
    scaled = F.col("center").isNotNull() | F.col("spread").isNotNull()
    return model.agg(
        F.max(F.when(f == INTERCEPT, F.col("coefficient"))).alias("intercept"),
        F.map_from_entries(
            F.collect_list(F.when(f != INTERCEPT, F.struct(f, F.col("coefficient"))))
        ).alias("coefficients"),
        F.map_from_entries(
            F.collect_list(F.when(scaled, F.struct(f, F.struct(F.col("center"), F.col("spread")))))
        ).alias("numeric"),
        F.lit(None).cast("map<string,array<string>>").alias("categories"),
    )


def document_from_params(spark: SparkSession, params: ModelParams,
                         categories: dict[str, list[str]] | None = None) -> DataFrame:
    coefs = {k: v for k, v in params.coefficients.items() if k != INTERCEPT}
    numeric = {k: (params.centers.get(k), params.spreads.get(k)) for k in params.centers}
    row = (params.coefficients.get(INTERCEPT), coefs, numeric, categories)
    return spark.createDataFrame([row], DOCUMENT_SCHEMA)


def save_document(doc: DataFrame, path: str) -> None:
    write_json_object(doc, path)


def load_document(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENT_SCHEMA).json(path)


def document_terms(doc: DataFrame) -> DataFrame:
    """(feature, coefficient, center, spread) rows of a document."""
    terms = doc.select(F.explode("coefficients").alias("feature", "coefficient"), "numeric")
    body = terms.select(
        "feature", "coefficient",
        F.try_element_at("numeric", F.col("feature"))["center"].alias("center"),
        F.try_element_at("numeric", F.col("feature"))["spread"].alias("spread"),
    )
    head = doc.where(F.col("intercept").isNotNull()).select(
        F.lit(INTERCEPT).alias("feature"), F.col("intercept").alias("coefficient"),
        F.lit(None).cast("double").alias("center"), F.lit(None).cast("double").alias("spread"),
    )
    return head.unionByName(body)


def params_from_document(doc: DataFrame) -> ModelParams:
    return ModelParams.from_frame(document_terms(doc))
