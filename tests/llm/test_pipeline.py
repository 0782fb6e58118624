"""End-to-end tests for the five pipeline stages on a corpus seeded with one case per stage."""

import random

import corpus_pipeline
from ledgermend.llm.corpus import read_table
from ledgermend.storage.workspace import store
from tests.llm.corpora import generate_edge_case_documents, generate_prose, write_corpus
from tests.support import collect_rows


def test_each_stage_handles_its_case_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(2)
    base_rows = generate_edge_case_documents()
    long_text = generate_prose(rng, 5_000)
    question = generate_prose(rng, 20)
    # The API key is a dummy value.
    injected_docs = {
        200: "Это совсем другой язык",
        201: long_text,
        202: long_text.upper() + " Ed.",
        203: f"{generate_prose(rng, 50)} {question} {generate_prose(rng, 50)}",
        204: f"{generate_prose(rng, 50)} api_key = 'Xk29Lq0Vb7Tz41Mn'",
    }
    rows = base_rows + [
        (doc_id, text, None, "s0") for doc_id, text in injected_docs.items()
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, question)])
    docs = read_table(spark, corpus_dir, "documents").selectExpr(
        "*", "bigint(length(text)) n_chars"
    )
    input_dtypes = docs.dtypes
    clean_rows = set(collect_rows(docs.where("doc_id BETWEEN 8 AND 29")))
    expected_ids_by_stage = [
        [201, 202, 203, 204],
        [201, 203, 204],
        [201, 204],
        [201, 204],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        docs = store(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == input_dtypes
        output_rows = collect_rows(docs)
        assert [
            row[0] for row in output_rows if row[0] in injected_docs
        ] == expected_ids
        assert clean_rows <= set(output_rows)
    redacted = docs.where("doc_id = 204").first()
    assert redacted.text.endswith(". [REDACTED]'")
    assert redacted.n_chars == len(redacted.text)
    packed_df = corpus_pipeline.pack_sequences(spark, docs, corpus_dir)
    assert collect_rows(packed_df.where("piece = 0"), "doc_id") == collect_rows(
        docs, "doc_id"
    )


def test_empty_corpus_returns_empty_packing_plan(spark, empty_corpus):
    packed_df = corpus_pipeline.run(spark, empty_corpus)
    assert packed_df.isEmpty()
    assert packed_df.columns[-2:] == ["sequence_id", "offset"]
