"""URL filtering with allow/block rules, falling back to gradient-boosted trees if none matches.

The model uses only lexical URL features and host suffix statistics, so it can also classify hosts
that do not appear on any list.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ledgermend.llm.addresses import last_host_labels, url_host, url_path, url_query
from ledgermend.llm.arrays import let, runs
from ledgermend.llm.corpus import null_to_empty, sample_by_hash
from ledgermend.operators.joins import lookup_join
from ledgermend.storage.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# Host keywords that indicate gambling, adult content, drug spam or advertising.
BLOCKLIST_WORDS = (
    "casino poker bet bets betting lottery adult porn xxx escort pills viagra spam ads adserver"
).split()

# Pseudo-count for smoothing each suffix's block rate towards the overall block rate.
_SUFFIX_PRIOR_ROWS = 20


@dataclass(frozen=True)
class UrlModel:
    """URL risk model. With single-class labels, `trees` is `None` and risk is `blocked_share`."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    blocked_share: float

    def with_risk(self, urls: DataFrame) -> DataFrame:
        """Add `risk`, the probability (0 to 1) that `url` should be blocked, to materialized rows."""
        if self.trees is None:
            return urls.withColumn("risk", lit(self.blocked_share))
        scored = self.trees.transform(
            _with_features(urls, self.suffixes, self.blocked_share)
        )
        return scored.select(
            *urls.columns, vector_to_array("probability")[1].alias("risk")
        )


def fit_url_model(
    labelled: DataFrame, max_examples: int = 20_000, trees: int = 15, depth: int = 4
) -> UrlModel:
    """Fit a model on rows of `url` and `blocked`, ignoring rows with a null label.

    Suffix statistics cover all rows. The trees are fitted on at most `max_examples` distinct rows,
    sampled by lowest hash.
    """
    labelled = labelled.select("url", col("blocked").cast("double").alias("label"))
    labelled = labelled.where(isnotnull("label"))
    suffix_counts = labelled.groupBy(_host_suffix()).agg(
        count("*").alias("suffix_rows"), F.sum("label").alias("suffix_blocked")
    )
    suffix_stats = materialize(suffix_counts)
    block_rate = (
        suffix_stats.agg(F.sum("suffix_blocked") / F.sum("suffix_rows")).first()[0]
        or 0.0
    )
    if block_rate in (0, 1):
        return UrlModel(None, suffix_stats, block_rate)
    url_hash = xxhash64("url")
    candidates = sample_by_hash(labelled, url_hash, 2 * max_examples).distinct()
    sample = candidates.orderBy(url_hash, "url", "label").limit(max_examples)
    examples = _with_features(materialize(sample), suffix_stats, block_rate).select(
        "features", "label"
    )
    classifier = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0)
    return UrlModel(classifier.fit(materialize(examples)), suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, matched `rule` (or null), `verdict` and `risk`.

    `rules` maps a host and path prefix, like `example.org/es/`, to `allow` or `block`. A rule matches
    its host and all subdomains if the URL path starts with the prefix. The longest rule wins, with
    ties going to the first. If no rule matches, a URL is blocked when its risk is >= `threshold`.

    A `url` that is null or has no `://` gets an empty host and path and is classified by the model.
    Duplicate rows are preserved, and other columns are ignored.
    """
    scored = model.with_risk(pages.select("page_id", "url")).select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path"), "risk"
    )
    model_verdict = when(col("risk") >= threshold, BLOCK).otherwise(ALLOW)
    rule_decisions = [
        when(_matches_rule(rule), array(lit(rule), lit(rules[rule])))
        for rule in sorted(rules, key=len, reverse=True)
    ]
    decision = coalesce(*rule_decisions, array(lit(None), model_verdict))
    return scored.select(
        "page_id",
        "host",
        "path",
        decision[0].alias("rule"),
        decision[1].alias("verdict"),
        "risk",
    )


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Generate weak labels for unlabelled data: `blocked` if the host contains one of `words`."""
    pattern = f"(?<![a-z])({'|'.join(map(re.escape, words))})(?![a-z])"
    return pages.select("url", url_host("url").rlike(pattern).alias("blocked"))


def lexical_features(url: Column | str) -> dict[str, Column]:
    """Return numeric lexical features of a URL, keyed by feature name."""
    full_url = null_to_empty(url)
    host = url_host(url)
    path = url_path(url)
    query = url_query(url)
    return {
        "length": length(full_url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, r"[^/]+"),
        "host_hyphens": _count_matches(host, "-"),
        "digit_ratio": _match_ratio(full_url, "[0-9]"),
        "host_digit_ratio": _match_ratio(host, "[0-9]"),
        "entropy": _entropy(full_url),
        "host_entropy": _entropy(host),
        "parameters": _count_matches(query, "[^&]+"),
        "escapes": _count_matches(full_url, "%[0-9A-Fa-f]{2}"),
        "extension_length": length(regexp_extract(path, r"\.(\w{1,8})\z", 1)),
    }


def _with_features(
    urls: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    with_stats = lookup_join(urls.select("*", _host_suffix()), suffix_stats, ["suffix"])
    row_count = zeroifnull("suffix_rows")
    blocked_count = zeroifnull("suffix_blocked")
    smoothed_rate = (blocked_count + _SUFFIX_PRIOR_ROWS * block_rate) / (
        row_count + _SUFFIX_PRIOR_ROWS
    )
    features = array(*lexical_features("url").values(), log1p(row_count), smoothed_rate)
    return with_stats.withColumn("features", array_to_vector(features))


def _host_suffix() -> Column:
    return last_host_labels(url_host("url"), 1).alias("suffix")


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    in_domain = (col("host") == host) | col("host").endswith(f".{host}")
    return in_domain & col("path").startswith(slash + path)


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _match_ratio(text: Column, pattern: str) -> Column:
    return zeroifnull(try_divide(_count_matches(text, pattern), length(text)))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the character distribution, in bits per character."""

    def compute_entropy(sorted_chars: Column) -> Column:
        char_runs = runs(sorted_chars, lambda left, right: left != right)
        probabilities = transform(char_runs, lambda run: size(run) / size(sorted_chars))
        return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

    return let(sort_array(split(text, "")), compute_entropy)
