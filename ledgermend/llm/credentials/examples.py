"""Synthetic training data for the secret tagger, for when no real leaked secrets are available.

Random credentials and similar-looking non-secret values are injected into lines from the corpus,
so the tagger learns what normal corpus text looks like and the labels are exact.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, split, xxhash64

from ledgermend.llm.batches import sanitize_utf8
from ledgermend.llm.corpus import sample_by_hash
from ledgermend.llm.credentials.scan import find_pattern_spans
from ledgermend.llm.credentials.tagger import Example

# In the formats below, `<x8-12>` is a placeholder for 8 to 12 random characters from alphabet x.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "d": string.digits,
    "h": string.digits + "abcdef",
    "H": string.digits + "ABCDEF",
    "l": string.ascii_lowercase,
    "L": string.ascii_uppercase,
    "p": string.ascii_letters + string.digits * 2 + "!#%*-_",
    "U": string.ascii_uppercase + "234567" * 2,
}
# Keys recognizable without context, modelled on the public formats of common services.
_KEY_FORMATS = (
    "<a24-48>",
    "<b40-40>",
    "<b42-42>==",
    "<h32-64>",
    "<H32-64>",
    "AKIA<U16-16>",
    "ASIA<U16-16>",
    "AIza<a35-35>",
    "ghp_<a36-36>",
    "glpat-<a20-20>",
    "sk_live_<a24-32>",
    "xoxb-<d11-13>-<d11-13>-<a24-24>",
    "eyJh<a16-32>.eyJ<a30-60>.<a43-43>",
)
# Secrets that are only recognizable from context.
_PASSWORD_FORMATS = ("<a8-20>", "<p8-20>", "<h12-22>", "<L1-1><l4-8><d2-4>")
_NON_SECRET_FORMATS = (
    "<d1-8>",
    "<d13-19>",
    "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
    "<d4-4>-<d2-2>-<d2-2>",
    "+<d1-2> (<d3-3>) <d3-3>-<d4-4>",
    "v<d1-1>.<d1-2>.<d1-2>",
    "<l2-24>",
    "<L2-24>",
    "<l2-6><d1-3>",
    "<L2-5>-<d1-4>",
    "<l3-6><L1-1><l3-8><L1-1><l3-8>",
    "<l3-8>_<l3-8>",
    "<l1-18>.<d1-2>@<l3-6><d0-1>.example.com",
    "https://<l3-10>.example.org/<l2-8>/<d1-6>",
    "/<l3-5>/<l3-8>/<l3-8>.<l2-4>",
    "<h8-8>-<h4-4>-<h4-4>-<h4-4>-<h12-12>",
)
_SECRET_NAMES = (
    "password passwd pwd passphrase secret client_secret token auth_token access_token api_key "
    "apikey access_key private_key credential credentials DB_PASSWORD SECRET_KEY TOKEN"
).split()
_NON_SECRET_NAMES = (
    "name user host port path version id date url mode level timeout email".split()
)
_SETTING_TEMPLATES = (
    "{name}={value}",
    "{name} = {value}",
    '{name} = "{value}"',
    "{name}: {value}",
    "{name}: '{value}'",
    '"{name}": "{value}",',
    "export {name}={value}",
    "--{name} {value}",
    "the {name} is {value}",
)
_SECRET_TEMPLATES = (
    "Authorization: Bearer {value}",
    "postgres://app:{value}@db.example.com/main",
)


def planted_examples(
    docs: DataFrame, max_lines: int = 3_000, max_line_chars: int = 300, seed: int = 0
) -> list[Example]:
    """Generate `max_lines` short prose or config examples, about half of which contain a secret.

    The prose is a hash-based sample of at most `max_lines` document lines, each no longer than
    `max_line_chars`. Lines that already match a secret pattern are excluded.
    """
    sampled_docs = sample_by_hash(docs, xxhash64("doc_id"), max_lines)
    lines = sampled_docs.select(
        "doc_id", explode(split(sanitize_utf8("text"), "\n")).alias("line")
    )
    short_lines = lines.where(F.length("line").between(1, max_line_chars))
    sample = (
        short_lines.orderBy(xxhash64("doc_id", "line"), "line")
        .limit(max_lines)
        .collect()
    )
    clean_lines = [row.line for row in sample if not find_pattern_spans(row.line)] or [
        ""
    ]
    rng = random.Random(seed)
    return [
        _generate_example(rng, clean_lines[i % len(clean_lines)])
        for i in range(max_lines)
    ]


def _generate_example(rng: random.Random, line: str) -> Example:
    if rng.random() < 0.25:
        prev_line, next_line = (
            "".join(_generate_non_secret(rng, _SETTING_TEMPLATES)) for _ in range(2)
        )
        before, after = f"{prev_line}\n", f"\n{next_line}"
    else:
        # Replace a word so that the injected text is surrounded by real corpus punctuation.
        start, end = rng.choice(
            [word.span() for word in re.finditer(r"\w+", line)] or [(0, 0)]
        )
        before, after = line[:start], line[end:]
    is_secret = rng.random() < 0.5
    templates = _SETTING_TEMPLATES if rng.random() < 0.3 else ["{value}"]
    prefix, value, suffix = (
        _generate_secret(rng) if is_secret else _generate_non_secret(rng, templates)
    )
    start = len(before + prefix)
    spans = [(start, start + len(value))] if is_secret else []
    return Example(before + prefix + value + suffix + after, spans)


def _generate_secret(rng: random.Random) -> tuple[str, str, str]:
    if rng.random() < 0.35:
        return "", _generate_value(rng, _KEY_FORMATS), ""
    value = _generate_value(rng, rng.choice([_KEY_FORMATS, _PASSWORD_FORMATS]))
    return _fill_template(
        rng, _SETTING_TEMPLATES + _SECRET_TEMPLATES, _SECRET_NAMES, value
    )


def _generate_non_secret(
    rng: random.Random, templates: Sequence[str]
) -> tuple[str, str, str]:
    """Generate a negative example: a non-secret value, or a secret's name without a value."""
    if rng.random() < 0.1:
        return "", rng.choice(_SECRET_NAMES), rng.choice(["", " is"])
    return _fill_template(
        rng, templates, _NON_SECRET_NAMES, _generate_value(rng, _NON_SECRET_FORMATS)
    )


def _fill_template(
    rng: random.Random, templates: Sequence[str], names: Sequence[str], value: str
) -> tuple[str, str, str]:
    prefix, suffix = (
        rng.choice(templates).replace("{name}", rng.choice(names)).split("{value}")
    )
    return prefix, value, suffix


def _generate_value(rng: random.Random, formats: Sequence[str]) -> str:
    def fill_placeholder(match: re.Match[str]) -> str:
        length = rng.randint(int(match[2]), int(match[3]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    return re.sub(r"<(\w)(\d+)-(\d+)>", fill_placeholder, rng.choice(formats))
