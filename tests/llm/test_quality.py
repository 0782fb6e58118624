"""Tests for the line-level quality model on held-out and mixed-quality documents."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgermend.llm.corpus import read_table
from ledgermend.llm.quality import fit_quality_model, score_quality
from ledgermend.llm.queries import rate_document_quality
from tests.llm.corpora import documents, read_stored_rows, write_corpus
from tests.support import collect_rows


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_model(docs, labels)


@pytest.fixture(scope="module")
def good(sample_dir):
    """Return long lines from documents labelled as high quality."""
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    longest_lines = (
        max(text.split("\n"), key=len) for doc_id, text in texts if labels.get(doc_id)
    )
    return [line for line in longest_lines if len(line) > 200][:8]


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored_rows = collect_rows(rate_document_quality(spark, sample_dir))
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in scored_rows
        if is_held_out
    }
    for quality in (0, 1):
        class_doc_ids = [doc_id for doc_id in held_out if labels.get(doc_id) == quality]
        assert np.mean([held_out[doc_id] == quality for doc_id in class_doc_ids]) >= 0.9

    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out)) for doc_id, label in labels.items()
    ]
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    rescored_df = rate_document_quality(
        spark, write_corpus(tmp_path, documents=texts, labels=flipped_labels)
    )
    assert [row[2] for row in collect_rows(rescored_df)] == pytest.approx(
        [row[2] for row in scored_rows]
    )


def test_score_is_length_weighted_mean_of_line_scores(spark, model, good):
    # Synthetic spam: each line repeats a single word.
    lines = [*good, *(f"{word} " * 60 for word in ("Buy", "Now", "Cheap", "Deal"))]
    row = score_quality(documents(spark, ["\n".join(lines)]), model).first()
    # Skip the last good line: its features include the spam after it, so it may score either way.
    assert (
        min(row.line_scores[: len(good) - 1]) > 0.5 > max(row.line_scores[len(good) :])
    )
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_ambiguous_line_score_depends_on_adjacent_lines(spark, model, good):
    texts = [f"{context}\nThe.\n{context[:-8]}" for context in (good[0], "Buy " * 60)]
    good_context_row, spam_context_row = score_quality(
        documents(spark, texts), model
    ).collect()
    assert good_context_row.line_scores[1] > 0.5 > spam_context_row.line_scores[1]


def test_scores_all_edge_case_rows(spark, odd_corpus, empty_corpus):
    scored_rows = rate_document_quality(spark, odd_corpus).collect()
    assert len(scored_rows) == len(read_stored_rows(odd_corpus, "documents", "doc_id"))
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in scored_rows)
    assert [row.score for row in scored_rows if row.doc_id in (100, 101, 103)] == [
        0,
        0,
        0,
    ]
    assert rate_document_quality(spark, empty_corpus).isEmpty()


def test_score_is_neutral_without_valid_training_labels(spark):
    docs = documents(spark, ["Some text."])
    model = fit_quality_model(docs, docs.select("doc_id", lit(7).alias("quality")))
    assert score_quality(docs, model).first().score == 0.5
