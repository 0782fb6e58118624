"""Tests for Merkle trees against a pure-Python reference implementation."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from ledgermend.llm.corpus import read_table
from ledgermend.llm.merkle import compare_trees, fingerprint_documents, merkle_tree
from tests.llm.corpora import EDGE_CASE_TEXTS, read_stored_rows
from tests.support import get_final_plan, frame, collect_rows


def split_sentences(text):
    return re.split(r"\n|(?<=[.!?]) ", text or "")


def reference_merkle_root(text):
    def digest(*parts):
        return hashlib.sha256(":".join(parts).encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        sections[-1].append(digest("paragraph", line))
        if not line or sections[-1][-1][0] in "01":
            sections.append([])
    return digest(
        "document", *(digest("section", *leaves) for leaves in sections if leaves)
    )


def compare_text_pairs(spark, pairs):
    pairs_df = frame(spark, {"a": "string", "b": "string"}, pairs)
    comparison = compare_trees(merkle_tree("a"), merkle_tree("b")).alias("both")
    return [row.both for row in pairs_df.select(comparison).collect()]


def test_roots_match_reference(spark, any_corpus):
    fingerprints_df = fingerprint_documents(read_table(spark, any_corpus, "documents"))
    texts = read_stored_rows(any_corpus, "documents", "doc_id", "text")
    expected = Counter((doc_id, reference_merkle_root(text)) for doc_id, text in texts)
    assert Counter(collect_rows(fingerprints_df, "doc_id", "fingerprint")) == expected
    assert len({root for _, root in expected}) == len({text or "" for _, text in texts})


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    trees = fingerprint_documents(read_table(spark, sample_dir, "documents"))
    plan = get_final_plan(trees.select(compare_trees(col("tree"), col("tree"))))
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))


def test_locates_edits_without_affecting_other_sections(spark):
    lines = [f"paragraph {i}" for i in range(20_000)]
    edited = [*lines[:50], "inserted", *lines[50:15_000], "changed", *lines[15_001:]]
    (result,) = compare_text_pairs(spark, [("\n".join(edited), "\n".join(lines))])
    assert result.paragraphs == [50, 15_001]
    assert 2 <= len(result.sections) <= 4


def test_locates_edit_within_long_line(spark):
    sentences = [f"This is sentence {i}." for i in range(20_000)]
    edited = [*sentences[:7_000], "Was it changed?", *sentences[7_001:]]
    (result,) = compare_text_pairs(
        spark, [("Title\n" + " ".join(edited), "Title\n" + " ".join(sentences))]
    )
    assert (result.paragraphs, result.sentences) == ([1], [(1, 7_000)])
    assert 0.999 < result.likeness < 1


def test_root_is_sensitive_to_sentence_separators_and_order(spark):
    texts = [
        "A. B.",
        "A.  B.",
        "A.B.",
        "A.\nB.",
        "A. B. ",
        "A. \nB.",
        "B. A.",
        "A. B.\n",
    ]
    texts_df = frame(spark, {"text": "string"}, [(text,) for text in texts])
    assert texts_df.select(merkle_tree("text")["root"]).distinct().count() == len(texts)


def test_similarity_is_length_weighted_sentence_overlap(spark):
    rng = random.Random(1)
    lines = ["", "a.", "bb", "😀😀😀", "a. bb", "a. a. ", "c? a.  d! e", *"cdefgh"]

    def generate_text():
        return "\n".join(rng.choices(lines, k=rng.randint(1, 30)))

    pairs = (
        [(generate_text(), generate_text()) for _ in range(100)]
        + [(x, x) for x in EDGE_CASE_TEXTS]
        + [("a", "b")]
    )
    for pair, result in zip(pairs, compare_text_pairs(spark, pairs), strict=True):
        left, right = (Counter(split_sentences(text)) for text in pair)
        shared_length, total_length = (
            sum((len(sentence) + 1) * count for sentence, count in sentences.items())
            for sentences in (left & right, left + right)
        )
        assert result.likeness == pytest.approx(2 * shared_length / total_length)
        left_lines, right_lines = ((text or "").split("\n") for text in pair)
        assert Counter(left_lines[i] for i in result.paragraphs) == Counter(
            left_lines
        ) - Counter(right_lines)
        assert (
            Counter(split_sentences(left_lines[i])[j] for i, j in result.sentences)
            == left - right
        )
