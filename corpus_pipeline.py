"""Five-stage pipeline that turns raw documents into a sequence packing plan for training.

Each stage consumes the full output of the previous one. All stages except the last preserve their
input columns, whatever their names, and every stage returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgermend.llm.corpus import read_table
from ledgermend.llm.credentials import SecretTagger, planted_examples, redact_secrets
from ledgermend.llm.decontamination import drop_contaminated
from ledgermend.llm.language import (
    EvidenceColumns,
    fit_text_model,
    filter_accepted_languages,
)
from ledgermend.llm.queries import build_packing_plan
from ledgermend.llm.simhash import drop_near_duplicates
from ledgermend.storage.workspace import store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the `lang` column.

    Null texts and texts without letters are dropped. A document's `lang` or `source` may be null.
    """
    return filter_accepted_languages(
        docs, EvidenceColumns.of_documents(), fit_text_model(docs)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` (null for null text). No rows are dropped."""
    redacted = redact_secrets(docs, SecretTagger.fit(planted_examples(docs)))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a training sequence. Null text is treated as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
