"""Tests for automaton-based decontamination against a brute-force n-gram scan."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from ledgermend.llm.decontamination import drop_contaminated, find_contamination
from ledgermend.llm.queries import report_contamination
from tests.llm.corpora import (
    documents,
    generate_prose,
    read_stored_rows,
    make_corpus_df,
)
from tests.support import get_final_plan, frame, collect_rows


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def expected_rows(corpus_dir):
    ngram_index = defaultdict(set)
    for item_id, text in read_stored_rows(corpus_dir, "benchmark", "item_id", "text"):
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    for doc_id, text in read_stored_rows(corpus_dir, "documents", "doc_id", "text"):
        words = split_words(text)
        hit_positions = set()
        item_ids = set()
        for width in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - width + 1):
                if words[start : start + width] in ngram_index:
                    hit_positions.update(range(start, start + width))
                    item_ids.update(
                        map(str, ngram_index[words[start : start + width]] - {None})
                    )
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        yield doc_id, len(words), len(hit_positions), len(item_ids), digest, bool(
            hit_positions
        )


def test_report_matches_brute_force(spark, any_corpus):
    actual = collect_rows(report_contamination(spark, any_corpus))
    assert Counter(actual) == Counter(expected_rows(any_corpus))


def test_question_and_answer_spans_index_original_text(spark):
    schema = {"item_id": "bigint", "question": "string", "answer": "string"}
    items = [(2, "Where is Köln?", "on the Rhine"), (10, "is Köln big", None)]
    text = "😀 So... WHERE,  is\nKöln -- big? It lies (on the rhine), not on the Rhinegold."
    docs = documents(spark, [text])
    benchmark = frame(spark, schema, items)
    row = find_contamination(docs, benchmark, ["question", "answer"]).first()
    span_texts = [text[span.start : span.end] for span in row.spans]
    assert span_texts == ["WHERE,  is\nKöln -- big", "on the rhine"]
    assert (row.n_hit, row.item_ids) == (7, ["10", "2"])


def test_multi_pass_matches_single_pass_when_automaton_exceeds_limit(spark):
    rng = random.Random(1)
    texts = [generate_prose(rng, 60) for _ in range(12)]
    docs = documents(spark, texts)
    benchmark = make_corpus_df(
        spark, "benchmark", [(i, texts[i // 2][i * 9 : 300]) for i in range(10)]
    )
    single_pass, multi_pass = (
        find_contamination(docs, benchmark, automaton_bytes=limit)
        .orderBy("doc_id")
        .collect()
        for limit in (1 << 20, 5_000)
    )
    assert multi_pass == single_pass
    assert sum(row.n_hit > 0 for row in single_pass) == 5


def test_preserves_clean_rows_in_single_scan_without_shuffle(spark):
    rows = [(1, "a Leak here"), (2, "leaky"), (2, "leaky"), (None, None)]
    docs = make_corpus_df(spark, "documents", rows, clashing=True)
    clean_df = drop_contaminated(
        docs, make_corpus_df(spark, "benchmark", [(1, "leak")])
    )
    assert collect_rows(clean_df) == [row for row in collect_rows(docs) if row[0] != 1]
    plan = get_final_plan(clean_df)
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
    assert collect_rows(
        drop_contaminated(docs, make_corpus_df(spark, "benchmark", []))
    ) == collect_rows(docs)
