"""Tests for language identification: held-out accuracy and the effect of each evidence source."""

import random

import pytest
from pyspark.sql.functions import avg, col, expr, when

from ledgermend.llm.corpus import read_table
from ledgermend.llm.language import (
    EvidenceColumns,
    LanguagePolicy,
    fit_text_model,
    identify_languages,
    filter_accepted_languages,
)
from ledgermend.llm.queries import identify_corpus_languages
from tests.llm.corpora import (
    documents,
    generate_prose,
    read_stored_rows,
    make_corpus_df,
)
from tests.support import collect_rows, settings, collect_values


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    is_held_out = col("doc_id") % 2 == 0
    model = fit_text_model(docs.where(~is_held_out))
    predictions = identify_languages(
        docs.where(is_held_out), EvidenceColumns.of_documents(), model, ["lang"]
    )
    assert (
        predictions.agg(avg(expr("int(lang = language AND accepted)"))).first()[0]
        >= 0.99
    )


def test_markup_suffix_and_host_resolve_ambiguous_text(spark):
    # Synthetic data: two languages in which the word "ok" is equally common.
    german, french = "zu ge " * 9, "le ou " * 9
    training_rows = [(1, german + "ok", "de"), (2, french + "ok", "fr")]
    context_pages = [("http://www.a.com/", german), ("http://www.b.com/", french)] * 20
    cases = [
        ("http://new.com/", "<p>ok</p>", None),
        ("http://x.net/", '<html lang="DE-at"><p>ok</p>', "de"),
        ("http://y.org/", "<meta http-equiv=content-language content=fr>ok", "fr"),
        ("http://new.de:8080/", "ok", "de"),
        ("http://new.fr/", f"<script>{german}</script><!-- {german} -->ok", "fr"),
        ("http://www.a.com/", "ok", "de"),
        ("http://unseen.b.com/", "ok", "fr"),
        ("http://www.a.com/", f'<html lang="de">{french}', "fr"),
        ("http://www.b.com/", f'<html lang="fr">{german}', "de"),
    ]
    pages = make_corpus_df(
        spark, "pages", [(i, *page[:2]) for i, page in enumerate(cases + context_pages)]
    )
    model = fit_text_model(make_corpus_df(spark, "documents", training_rows))
    predictions = identify_languages(
        pages, EvidenceColumns.of_pages(), model, ["page_id"]
    )
    accepted_languages = predictions.select(
        "page_id", when(col("accepted"), col("language"))
    )
    assert collect_rows(accepted_languages)[: len(cases)] == [
        (i, case[2]) for i, case in enumerate(cases)
    ]


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_prior_uses_most_specific_domain_level_with_votes(spark, broadcast_bytes):
    # Synthetic data: a German host in a French domain, under a German suffix, in a French corpus.
    german = "zu ge " * 9 + "ok"
    french = "le ou " * 9 + "ok"
    context_rows = [(german, "de", "x.a.org")] * 20 + [(french, "fr", "y.a.org")] * 80
    context_rows += [(german, "de", "b.org")] * 400 + [(french, "fr", "c.net")] * 2_000
    expected = {"x.a.org": "de", "new.a.org": "fr", "new.org": "de", "new.info": "fr"}
    rows = context_rows + [("ok", None, host) for host in expected]
    docs = make_corpus_df(spark, "documents", [(i, *row) for i, row in enumerate(rows)])
    with settings(spark, {"spark.ledgermend.broadcastBytes": broadcast_bytes}):
        model = fit_text_model(docs)
        predictions = identify_languages(
            docs, EvidenceColumns.of_documents(), model, ["lang", "source"]
        )
        assert (
            dict(collect_rows(predictions.where("lang IS NULL"), "source", "language"))
            == expected
        )


def test_filter_keeps_only_allowed_and_known_languages(spark):
    rng = random.Random(1)
    rows = [
        (i, generate_prose(rng, 200, lang), lang)
        for i, lang in enumerate(["en", "de", "fr"])
    ]
    rows += [
        (3, "Это совсем другой язык", None),
        (4, "12 34 !?", "en"),
        (5, None, "en"),
    ]
    docs = make_corpus_df(spark, "documents", rows, clashing=True)
    accepted_df = filter_accepted_languages(
        docs,
        EvidenceColumns.of_documents(),
        fit_text_model(docs),
        LanguagePolicy(["en", "fr"]),
    )
    assert collect_rows(accepted_df) == collect_rows(docs.where("doc_id IN (0, 2)"))


def test_accepts_any_text_with_letters_when_labels_are_missing(spark):
    docs = documents(spark, ["some words", "..."])
    accepted_df = filter_accepted_languages(
        docs, EvidenceColumns.of_documents(), fit_text_model(docs)
    )
    assert collect_values(accepted_df, "doc_id") == [0]


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(ValueError, match="over 1 languages"):
        fit_text_model(
            make_corpus_df(spark, "documents", [(1, "a", "en"), (2, "b", "de")]),
            max_languages=1,
        )


def test_classifies_all_edge_case_rows(spark, odd_corpus, empty_corpus):
    result_rows = identify_corpus_languages(spark, odd_corpus).collect()
    docs = read_stored_rows(odd_corpus, "documents", "doc_id", "lang")
    assert len(result_rows) == len(docs) + len(
        read_stored_rows(odd_corpus, "pages", "page_id")
    )
    predictions = {(row.doc_id, row.language, row.accepted) for row in result_rows}
    assert predictions >= {(doc_id, lang, True) for doc_id, lang in docs[:30]}
    assert predictions >= {(doc_id, "und", False) for doc_id in range(100, 104)}
    assert identify_corpus_languages(spark, empty_corpus).isEmpty()
