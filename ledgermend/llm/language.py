"""Language identification that combines four kinds of evidence using Bayes' rule.

    posterior(language) ∝ P(text | language) · P(declared | language) · P(language | host)

The text likelihood comes from letter trigrams, and the declared language from the markup. The host
prior is estimated from the host's other texts and smoothed hierarchically: towards the rest of its
domain, then the rest of its top-level suffix, then the corpus, weighted by the suffix's country.
The likelihood therefore dominates for long texts, and the prior for short ones.

In addition to the known languages, `und` (undetermined) has a uniform trigram distribution. It is
selected for texts that fit no known language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from ledgermend.llm.addresses import last_host_labels, url_host
from ledgermend.llm.batches import (
    iter_chunk_slices,
    map_texts,
    shift_within_segments,
    sanitize_utf8,
    segment_sums,
    utf8_bytes,
)
from ledgermend.llm.corpus import ROW_COLUMN, null_to_empty, unwrap_rows
from ledgermend.operators.joins import lookup_join
from ledgermend.storage.workspace import store

UNDETERMINED = "und"
# Country-code top-level domains, keyed by their primary language.
COUNTRY_SUFFIXES = {
    "de": "de at",
    "en": "uk us au nz ie",
    "es": "es mx ar cl pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt br",
    "ru": "ru",
    "zh": "cn tw",
}

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_LETTER_BYTES = np.array(
    [b if b > 127 or chr(b).isalpha() else 0 for b in range(256)], np.uint8
)
# Fraction of each language's probability mass reserved for unseen trigrams.
_SMOOTHING_WEIGHT = 0.05
# Each letter appears in three trigrams, so they are not independent observations.
_TRIGRAM_OVERLAP = 3

_LANG_DECLARATION_PATTERN = (
    r"""(?i)<(?:html\b[^<>]*?[\s:]lang|meta\s+http-equiv=["']?content-language["']?\s+content)"""
    r"""\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w{1,10};"
)


class EvidenceColumns(NamedTuple):
    """Column expressions for a row's text, host and declared language."""

    text: Column
    host: Column
    declared: Column

    @classmethod
    def of_pages(cls, url: str = "url", html: str = "html") -> EvidenceColumns:
        return cls(
            regexp_replace(html, _MARKUP_PATTERN, " "),
            url_host(url),
            _extract_declared_language(html),
        )

    @classmethod
    def of_documents(
        cls, source: str = "source", text: str = "text"
    ) -> EvidenceColumns:
        return cls(col(text), col(source), _extract_declared_language(text))

    def columns(self) -> list[Column]:
        return [column.alias(name) for name, column in self._asdict().items()]


@dataclass(frozen=True)
class LanguagePolicy:
    """Acceptance criteria and the weight given to each kind of evidence."""

    # Languages to accept. If empty, all known languages are accepted.
    wanted: Sequence[str] = ()
    min_confidence: float = 0.65
    # Likelihood ratios in favour of the language that matches the declared tag or country suffix.
    declared_odds: float = 12.0
    suffix_odds: float = 8.0
    # Pseudo-count, in texts, given to the parent level at each level of the prior.
    smoothing: float = 5.0


class TextModel(NamedTuple):
    """Log probabilities of the trigram buckets for each language, with `und` last."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_text_model(labelled: DataFrame, max_languages: int = 256) -> TextModel:
    """Fit a trigram model on every `text` that has a `lang` label.

    Collects at most 65,536 counts per language to the driver. Raises `ValueError` if there are
    more than `max_languages` languages.
    """
    texts = labelled.where(~col("lang").isin("", UNDETERMINED))
    texts = texts.select("lang", sanitize_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(
        _count_trigrams, "lang string, bucket long, count long"
    )
    counts = partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    grouped = counts.groupBy("lang").agg(
        collect_list(struct("bucket", "count")).alias("counts")
    )
    collected = grouped.limit(max_languages + 1).toArrow().sort_by("lang")
    if len(collected) > max_languages:
        raise ValueError(f"the labels name over {max_languages} languages")
    languages = collected["lang"].to_pylist()
    count_matrix = np.zeros((len(collected) + 1, _BUCKETS))
    for row, language_counts in enumerate(collected["counts"]):
        buckets, bucket_counts = language_counts.values.flatten()
        count_matrix[row, buckets.to_numpy()] = bucket_counts.to_numpy()
    count_matrix[-1] = 1
    probabilities = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    smoothed = (1 - _SMOOTHING_WEIGHT) * probabilities + _SMOOTHING_WEIGHT / _BUCKETS
    return TextModel([*languages, UNDETERMINED], np.log(smoothed).astype(np.float32))


def identify_languages(
    df: DataFrame,
    evidence: EvidenceColumns,
    model: TextModel,
    passthrough_cols: Sequence[str],
    policy: LanguagePolicy = LanguagePolicy(),
) -> DataFrame:
    """Return `passthrough_cols`, `language`, its posterior as `confidence`, and `accepted` per row.

    `text_language` is the prediction from the text alone. A text that is null or has no letters is
    `und` with confidence 0, and `und` is never accepted unless the model has no known languages.
    Rows without a host share one prior. Duplicate rows each contribute to the priors and are each
    returned. Ties are broken alphabetically, and other columns are ignored.
    """
    scored = store(
        _score_texts(df, struct(*passthrough_cols), evidence, model),
        "language-evidence",
    )
    classified = _with_verdict(
        scored, _aggregate_host_votes(scored, model), model, policy
    )
    text_language = _most_likely_language(col("by_text"), model).alias("text_language")
    return classified.select(f"{ROW_COLUMN}.*", "verdict.*", text_language)


def filter_accepted_languages(
    df: DataFrame,
    evidence: EvidenceColumns,
    model: TextModel,
    policy: LanguagePolicy = LanguagePolicy(),
) -> DataFrame:
    """Return the rows that `identify_languages` accepts, preserving all columns.

    Texts are scored twice, for the priors and for classification, to avoid materialising them.
    """
    scored = _score_texts(df, struct("*"), evidence, model)
    classified = _with_verdict(
        scored, _aggregate_host_votes(scored, model), model, policy
    )
    return unwrap_rows(classified.where("verdict.accepted"))


def _extract_declared_language(markup: str) -> Column:
    return lower(regexp_extract(markup, _LANG_DECLARATION_PATTERN, 1))


def _score_texts(
    df: DataFrame, row: Column, evidence: EvidenceColumns, model: TextModel
) -> DataFrame:
    """Compute `by_text`, the posterior under a uniform prior, or null if a text has no letters."""
    log_probabilities = df.sparkSession.sparkContext.broadcast(model.log_probabilities)
    text_posterior = map_texts(
        partial(_text_posteriors, log_probabilities),
        pa.list_(pa.float64()),
        evidence.text,
    )
    return df.select(
        row.alias(ROW_COLUMN),
        null_to_empty(evidence.host).alias("host"),
        evidence.declared.alias("declared"),
        text_posterior.alias("by_text"),
    )


def _aggregate_host_votes(scored: DataFrame, model: TextModel) -> DataFrame:
    """Return one row per host with text posteriors summed by host, domain, suffix and corpus."""

    def sum_votes(column: str) -> Column:
        sums = (f"zeroifnull(sum({column}[{k}]))" for k in range(len(model.languages)))
        return expr(f"array({', '.join(sums)}) AS votes")

    levels = {
        "suffix": last_host_labels("host", 1),
        "domain": last_host_labels("host", 2),
    }
    hosts = scored.groupBy("host").agg(sum_votes("by_text")).withColumns(levels)
    # The grouping keys are never null, so nulls in the rollup identify the aggregation level.
    rollup = store(hosts.rollup(*levels, "host").agg(sum_votes("votes")), "votes")
    joined = rollup.where("host IS NOT NULL")
    for level, child_level in pairwise([*levels, "host"]):
        votes = rollup.where(f"{level} IS NOT NULL AND {child_level} IS NULL")
        joined = lookup_join(
            joined, votes.selectExpr(level, f"votes AS {level}_votes"), [level]
        )
    corpus_rows = rollup.where("suffix IS NULL").collect()
    corpus_votes = lit(
        corpus_rows[0].votes if corpus_rows else [0.0] * len(model.languages)
    )
    return store(
        joined.drop("domain").withColumn("corpus_votes", corpus_votes), "priors"
    )


def _with_verdict(
    scored: DataFrame, host_votes: DataFrame, model: TextModel, policy: LanguagePolicy
) -> DataFrame:
    is_declared = [col("declared") == name for name in model.languages]
    weighted = _with_host_prior(
        lookup_join(scored, host_votes, ["host"]), model, policy
    )
    weighted = weighted.withColumn(
        "odds", _odds_weights(is_declared, policy.declared_odds)
    )
    posterior_expr = _normalise_weights(
        "transform(by_text, (p, k) -> p * odds[k] * prior[k])"
    )

    posterior = col("posterior")
    language = _most_likely_language(posterior, model)
    confidence = zeroifnull(array_max(posterior))
    allowed_languages = policy.wanted or model.languages[:-1] or model.languages
    accepted = isnotnull(posterior) & language.isin(*allowed_languages)
    accepted &= confidence >= policy.min_confidence
    verdict = struct(
        language.alias("language"),
        confidence.alias("confidence"),
        accepted.alias("accepted"),
    )
    # The explode blocks predicate pushdown, which would copy every earlier step into later filters.
    with_posterior = weighted.withColumn("posterior", explode(array(posterior_expr)))
    return with_posterior.withColumn("verdict", verdict)


def _with_host_prior(
    df: DataFrame, model: TextModel, policy: LanguagePolicy
) -> DataFrame:
    """Refine the prior from corpus level down to host. Each level excludes its child's votes."""
    suffix_lists = (COUNTRY_SUFFIXES.get(name, "").split() for name in model.languages)
    suffix_odds = _odds_weights(
        [col("suffix").isin(suffixes) for suffixes in suffix_lists], policy.suffix_odds
    )
    corpus_weights = "transform(corpus_votes, (n, k) -> (n - by_text[k] + 1) * odds[k])"
    df = df.withColumn("odds", suffix_odds).withColumn(
        "prior", _normalise_weights(corpus_weights)
    )
    for level, child_level in pairwise(
        ["suffix_votes", "domain_votes", "votes", "by_text"]
    ):
        sibling_votes = f"greatest({level}[k] - {child_level}[k], 0)"
        smoothed = (
            f"transform(prior, (p, k) -> {sibling_votes} + {policy.smoothing} * p)"
        )
        df = df.withColumn("prior", _normalise_weights(smoothed))
    return df


def _odds_weights(conditions: Sequence[Column], odds: float) -> Column:
    return array(*(when(condition, odds).otherwise(1.0) for condition in conditions))


def _normalise_weights(weights_sql: str) -> Column:
    """Divide the array produced by the SQL expression by its sum."""
    finish_sql = f"mass -> transform({weights_sql}, weight -> weight / mass)"
    return expr(
        f"aggregate({weights_sql}, 0D, (so_far, weight) -> so_far + weight, {finish_sql})"
    )


def _most_likely_language(posterior: Column, model: TextModel) -> Column:
    """Return the first language with the highest posterior, or `und` if the posterior is null."""
    position = array_position(posterior, array_max(posterior)).cast("int")
    return element_at(
        lit(model.languages), coalesce(position, lit(len(model.languages)))
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket of the trigram centred on each letter byte, and the text boundaries."""
    data, bounds = utf8_bytes(pc.utf8_lower(texts))
    letters = _LETTER_BYTES[data]
    positions = np.flatnonzero(letters)
    codes = letters.astype(np.uint32)
    for distance in (-1, 1):
        codes = codes << 8 | shift_within_segments(letters, bounds, distance)
    # Multiplicative hashing with the golden ratio.
    buckets = codes[positions] * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
    return buckets.astype(np.intp), positions.searchsorted(bounds)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk_slice in iter_chunk_slices(texts):
                buckets, _ = _hash_trigrams(texts[chunk_slice])
                counts[language.as_py()] += np.bincount(buckets, minlength=_BUCKETS)
    for name, bucket_counts in counts.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        names = pa.repeat(name, len(nonzero_buckets))
        yield pa.record_batch(
            {
                "lang": names,
                "bucket": nonzero_buckets,
                "count": bucket_counts[nonzero_buckets],
            }
        )


def _text_posteriors(log_probabilities: Broadcast, texts: pa.Array) -> pa.Array:
    buckets, bounds = _hash_trigrams(texts)
    sums = [segment_sums(table[buckets], bounds) for table in log_probabilities.value]
    log_likelihoods = np.column_stack(sums) / _TRIGRAM_OVERLAP
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    posteriors = likelihoods / likelihoods.sum(axis=1, keepdims=True)
    offsets = np.arange(len(texts) + 1) * len(sums)
    has_no_letters = np.diff(bounds) == 0
    return pa.ListArray.from_arrays(
        offsets, posteriors.ravel(), mask=pa.array(has_no_letters)
    )
