"""Queries that run the operators on a data directory with production settings, as flat reports."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    equal_null,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ledgermend.llm.corpus import read_table
from ledgermend.llm.credentials import (
    PATTERN_KINDS,
    SecretTagger,
    find_secrets,
    planted_examples,
)
from ledgermend.llm.decontamination import find_contamination
from ledgermend.llm.language import EvidenceColumns, fit_text_model, identify_languages
from ledgermend.llm.packing import pack_best_fit
from ledgermend.llm.quality import fit_quality_model, score_quality
from ledgermend.llm.simhash import cluster_near_duplicates
from ledgermend.llm.tokens import Vocabulary, tokenize_into_pieces
from ledgermend.llm.url_filter import (
    ALLOW,
    BLOCK,
    fit_url_model,
    classify_urls,
    label_by_host_words,
)
from ledgermend.llm.warc import page_records, read_warc, resolve_revisits, write_warc
from ledgermend.llm.warc.pages import base32_sha1, page_id
from ledgermend.storage.workspace import new_folder_path, store

SEQUENCE_TOKENS = 2048
VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=0, ignores_spacing=True)
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def rate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, holding out the labels of a third of them from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = equal_null(crc32(col("doc_id").cast("string")) % 3, lit(1))
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the placement of each document piece, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(docs, VOCABULARY, SEQUENCE_TOKENS)
    with_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_best_fit(with_checksums, SEQUENCE_TOKENS)


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page URL as allowed or blocked."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, URL_RULES, fit_url_model(label_by_host_words(pages)))


def identify_corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page; each row has a `doc_id` or a `page_id`."""
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    texts = docs.select(
        "doc_id", *EvidenceColumns.of_documents().columns()
    ).unionByName(
        pages.select("page_id", *EvidenceColumns.of_pages().columns()),
        allowMissingColumns=True,
    )
    evidence = EvidenceColumns(*map(col, EvidenceColumns._fields))
    return identify_languages(
        texts, evidence, fit_text_model(docs), ["doc_id", "page_id"]
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap with the benchmark."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document and count those matched by the fixed patterns."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = read_table(spark, data_dir, "documents")
    return find_secrets(docs, SecretTagger.fit(planted_examples(docs))).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and report the round-trip result per page.

    Sizes and digests are computed from the payloads as read; a revisit record inherits them from
    the response it refers to.
    """
    archive_dir = new_folder_path(spark, "archives")
    write_warc(
        page_records(read_table(spark, data_dir, "pages"), datetime.now(UTC)),
        archive_dir,
    )

    def read_records(record_type: str, *columns: str) -> DataFrame:
        required_columns = ["record_type", "other_headers", *columns]
        records = read_warc(
            spark, archive_dir, required_columns, col("record_type") == record_type
        )
        return records.select(page_id(), "record_type", *columns)

    payload_stats = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": base32_sha1("payload"),
    }
    responses = (
        read_records("response", "record_id", "payload")
        .withColumns(payload_stats)
        .drop("payload")
    )
    responses = store(responses, "responses")
    revisits = store(read_records("revisit", "refers_to"), "revisits")
    resolved = resolve_revisits(
        revisits, responses, ["page_id", *payload_stats]
    ).select(
        "page_id",
        *(col(f"original_{name}").alias(name) for name in payload_stats),
        "record_type",
        col("original_page_id").alias("refers_to"),
    )
    return resolved.unionByName(responses.drop("record_id"), allowMissingColumns=True)
