"""Explicit schemas and readers for the input tables.

Every table is read with a declared schema so a renamed or missing column
fails early with its name instead of surfacing as nulls deep in a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAIL_RAW_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("receiver", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("urls", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
    ]
)

SMS_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("label_text", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("predicted_label", T.IntegerType()),
        T.StructField("true_label", T.IntegerType()),
    ]
)

RESOURCE_SCHEMAS = {
    "stop_words": T.StructType([T.StructField("word", T.StringType())]),
    "spam_terms": T.StructType([T.StructField("term", T.StringType())]),
    "lemmas": T.StructType(
        [T.StructField("token", T.StringType()), T.StructField("lemma", T.StringType())]
    ),
    "suffix_rules": T.StructType(
        [
            T.StructField("suffix", T.StringType()),
            T.StructField("replacement", T.StringType()),
            T.StructField("min_stem", T.IntegerType()),
        ]
    ),
    "lexicon": T.StructType(
        [
            T.StructField("token", T.StringType()),
            T.StructField("valence", T.DoubleType()),
            T.StructField("kind", T.StringType()),
        ]
    ),
    "feature_groups": T.StructType(
        [
            T.StructField("group_name", T.StringType()),
            T.StructField("family", T.StringType()),
            T.StructField("feature", T.StringType()),
            T.StructField("position", T.IntegerType()),
        ]
    ),
}

SCHEMAS = {
    "mail_raw": MAIL_RAW_SCHEMA,
    "sms_corpus": SMS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    **RESOURCE_SCHEMAS,
}


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Raise ValueError naming every required column that the frame lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` and project it onto the declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    require_columns(df, schema.fieldNames(), name)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
