"""Small test corpora. All texts, chats and credentials are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
}
# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = (
    "row count rows item size rank fingerprint component leader found spans score host verdict "
    "suffix features label risk content payload line tree by_text origin place _salt _salts a.b"
).split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ing".split(),
    "de": "sch ei ung keit ver ge zu ä ü pf".split(),
    "fr": "eau ou ment que é è oi eux ç ai".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "one",
    "Two WORDS",
    "İstanbul ΟΔΟΣ straße e\u0301 \u0301x no\u00a0break\u2003wide\x85next\x1fend",
    "😀 astral 𝔘𝔫𝔦 and a \x00 nul\r\nsecond line\n",
    "it's <|endoftext|> and<|startoftext|>x <|ENDOFTEXT|> 12345 ?!",
    "x" * 5_000,
    "again " * 6_000,
]


def generate_prose(rng, num_words, language="en"):
    """Generate sentences of random pseudo-words, a few sentences per line."""
    parts, syllables = [], SYLLABLES[language]
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(4, 14))
        word_syllables = (
            rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(sentence_length)
        )
        parts += [
            " ".join(map("".join, word_syllables)).capitalize(),
            ".",
            rng.choice("  \n"),
        ]
        num_words -= sentence_length
    return "".join(parts[:-1])


def generate_edge_case_documents():
    """Generate prose and edge-case rows with duplicates, a reused ID and nulls in every column."""
    rng = random.Random(1)
    languages = [*SYLLABLES] * 10
    rows = [
        (i, generate_prose(rng, 80, lang), lang, f"s{i % 3}")
        for i, lang in enumerate(languages)
    ]
    rows += [(100 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[3], rows[3], (4, generate_prose(rng, 50), "en", "s1")]
    rows += [
        (None, generate_prose(rng, 50), "en", ""),
        (-(2**63), rows[7][1], "de", "s0"),
    ]
    return [*rows, (2**63 - 1, generate_prose(rng, 30_000), "en", "s0")]


def make_arrow_table(name, rows, clashing=False):
    schema = pa.schema(
        {column: pa.type_for_alias(dtype) for column, dtype in SCHEMAS[name].items()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column in COLLIDING_COLUMNS if clashing else ():
        table = table.append_column(column, pa.array(["mine"] * len(rows), pa.string()))
    return table


def make_corpus_df(spark, name, rows, clashing=False):
    return spark.createDataFrame(make_arrow_table(name, rows, clashing))


def documents(spark, texts):
    return make_corpus_df(spark, "documents", list(enumerate(texts)))


def write_corpus(folder, **tables):
    """Write all corpus tables to Parquet with `COLLIDING_COLUMNS`; omitted tables are empty."""
    for name in SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []), clashing=True)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def read_stored_rows(folder, name, *columns):
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
