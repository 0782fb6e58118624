"""Shared fixtures for corpus table directories."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_edge_case_documents,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    docs = generate_edge_case_documents()
    urls = [
        None,
        "",
        "no-scheme.org/es/",
        "http://",
        "HTTP://Ä.Example.ORG/es/x?a#b",
        "x://org?/",
    ]
    urls += ["http://a.com/de/\r\nWARC-Type: x", "http://casino.net/" + "9z" * 20_000]
    pages = [
        (i, urls[i % len(urls)], text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    benchmark_texts = [
        docs[0][1][40:200],
        docs[1][1],
        "two words",
        "again " * 12,
        "",
        None,
        "?!",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=docs,
        pages=[
            *pages,
            pages[4],
            pages[15],
            (None, urls[4], "one"),
            (None, None, "no id"),
        ],
        labels=[
            (0, 1),
            (0, 0),
            (2, 1),
            (3, 1),
            (3, 1),
            (110, 0),
            (100, 0),
            (5, None),
            (None, 1),
        ],
        benchmark=[
            *enumerate(benchmark_texts, start=8),
            (8, benchmark_texts[0]),
            (None, "one"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
