"""Cluster error messages by root cause, across differences in wording, format and language.

Each message is normalized to its keywords (its *wording*): markup, ids and names are removed, and
a glossary translates other languages into English. Only distinct wordings are clustered, using
spherical k-means with k above the likely number of causes. Clusters with similar centroids are
then merged, so the number of causes is inferred from the data.

Wordings with no words in common, such as those in a language missing from the glossary, are linked
through their requests: causes are merged if they share a *trigger*, a field value that appears in
nearly all of their requests and is otherwise uncommon.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    from_json,
    isnotnull,
    lit,
    log10,
    lower,
    median,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sha2,
    signum,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ledgermend.functions.http_status import is_posted, is_rejected, outcome
from ledgermend.functions.json_values import with_parsed_json
from ledgermend.operators.components import local_connected_components
from ledgermend.operators.envelope import typed_field
from ledgermend.operators.joins import adaptive_join, lookup_join
from ledgermend.operators.responses import deduplicate_calls, with_error_messages
from ledgermend.sources.tables import InputTables
from ledgermend.storage.workspace import materialize

# English billing terms with their French, Spanish and German translations.
GLOSSARY = {
    "account": ("compte", "cuenta", "konto"),
    "amount": ("montant", "importe", "betrag"),
    "bill": ("facture", "factura", "rechnung"),
    "card": ("carte", "tarjeta", "karte"),
    "closed": ("fermé", "cerrado", "geschlossen"),
    "limit": ("plafond", "límite", "grenze"),
    "payer": ("payeur", "pagador", "zahler"),
    "refused": ("refusé", "rechazado", "abgelehnt"),
}
# Stop words that only signal a failure, which the status code already captures.
GENERIC_ERROR_WORDS = (
    "error",
    "failed",
    "refused",
    "rejected",
    "request",
    "response",
    "result",
)

# A word this many times rarer than its message's median word is a value, such as a payer's name.
VALUE_RARITY = 5
# Weight of the text in message similarity; the status gets the remainder. A rejection states its
# cause, whereas the text of a fault depends on which proxy or library reported it.
TEXT_SHARE_OF_REFUSALS = 0.8
TEXT_SHARE_OF_FAULTS = 0.25
NUM_TERM_FEATURES = 1 << 11
# Request fields that are trigger candidates, in addition to the amount's sign and digit count.
TRIGGER_FIELDS = (
    "src_application_cd",
    "input_channel_cd",
    "card_type",
    "payment_method_cd",
    "payment_type_cd",
    "customer_type",
    "billing_application_cd",
)
# Trigger thresholds: minimum count and share of a cause's rejections, and maximum share overall.
TRIGGER_MESSAGES = 8
TRIGGER_SHARE_OF_CAUSE = 0.9
TRIGGER_SHARE_OF_ALL = 0.4

_WORDS_KEYS = ["words", "status_kind"]
_WORDING_KEYS = ["wording", "status_kind"]


def assign_error_causes(
    responses: DataFrame,
    max_causes: int = 48,
    min_similarity: float = 0.5,
    glossary: Mapping[str, tuple[str, ...]] = GLOSSARY,
) -> DataFrame:
    """Label every message of every failed call with its cause's id, example and message count."""
    parsed = with_parsed_json(responses.where(~is_posted()), "document", "request")
    failures = deduplicate_calls(
        parsed, "status_code", "response_body", _extract_trigger_values("document")
    )
    status_kind = when(is_rejected(), col("status_code").cast("string")).otherwise(
        outcome()
    )
    messages = materialize(
        with_error_messages(failures, otherwise=col("response_body"))
        .select("*", posexplode("messages").alias("place", "message"))
        .drop("response_body", "messages")
        .withColumns({"words": _words("message"), "status_kind": status_kind})
    )
    word_lists = materialize(_with_wordings(messages, glossary))
    wordings = word_lists.groupBy(*_WORDING_KEYS).agg(
        F.sum("count").alias("count"), F.min("example").alias("example")
    )
    clustered = materialize(_cluster_wordings(wordings, max_causes, min_similarity))
    labelled = adaptive_join(
        word_lists, clustered.select(*_WORDING_KEYS, "cause_id"), _WORDING_KEYS
    )
    labelled = materialize(labelled.select(*_WORDS_KEYS, "cause_id"))
    merged_id = _merge_causes_by_trigger(
        lookup_join(messages, labelled, _WORDS_KEYS), max_causes
    )
    causes = clustered.groupBy(merged_id.alias("cause_id")).agg(
        F.max(struct("count", "example"))["example"].alias("cause_example"),
        F.sum("count").alias("cause_messages"),
    )
    labels = materialize(
        adaptive_join(labelled.withColumn("cause_id", merged_id), causes, ["cause_id"])
    )
    return lookup_join(messages, labels, _WORDS_KEYS).select(
        "response_id",
        (col("place") + 1).alias("message_no"),
        "status_code",
        "message",
        *causes.columns,
    )


def _extract_trigger_values(document_col: str) -> Column:
    """Return the candidate triggers of a rejected request as `field=value` strings."""
    amount = typed_field(document_col, "payment_amount")
    values = {name: typed_field(document_col, name) for name in TRIGGER_FIELDS}
    values["amount"] = signum(amount) * ceil(log10(F.abs(amount) + 1))
    pairs = (concat(lit(f"{name}="), value) for name, value in values.items())
    return when(is_rejected(), array_compact(array(*pairs))).alias("traits")


def _merge_causes_by_trigger(messages: DataFrame, max_causes: int) -> Column:
    """Return an expression that remaps `cause_id` so causes with a common trigger share an id.

    A cause has at most one trigger per field, which bounds the rows collected to the driver.
    """
    rejections = messages.where(isnotnull("traits"))
    cause_sizes = materialize(
        rejections.groupBy("cause_id").agg(count("*").alias("of_cause"))
    )
    traits = rejections.select("cause_id", explode("traits").alias("trait"))
    trait_counts = materialize(traits.groupBy("cause_id", "trait").count())
    trait_total = F.sum("count").over(Window.partitionBy("trait"))
    triggers = (
        lookup_join(trait_counts, cause_sizes, ["cause_id"])
        .withColumn("of_trait", trait_total)
        .where(col("count") >= TRIGGER_MESSAGES)
        .where(col("count") >= TRIGGER_SHARE_OF_CAUSE * col("of_cause"))
        .where(
            col("of_trait")
            <= TRIGGER_SHARE_OF_ALL * cause_sizes.agg(F.sum("of_cause")).scalar()
        )
    )
    min_cause_id = F.min("cause_id").over(Window.partitionBy("trait"))
    edges = np.array(triggers.select("cause_id", min_cause_id).collect(), int).reshape(
        -1, 2
    )
    roots = local_connected_components(*edges.T, max_causes + 1)
    return lit(np.unique(roots, return_inverse=True)[1].tolist())[col("cause_id")]


def _words(message_col: str) -> Column:
    """Tokenize a message into distinct lowercase words, dropping markup and ids."""
    text = lower(regexp_replace(message_col, "<[^<>]*+>", " "))
    return array_distinct(regexp_extract_all(text, lit(r"(?U)\b\p{L}{2,}+\b"), 0))


def _with_wordings(
    messages: DataFrame, glossary: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    """Return each distinct `words` and status pair with its `count` and keywords (`wording`)."""
    to_english = {word: term for term, words in glossary.items() for word in words}
    translations = from_json(lit(json.dumps(to_english)), "map<string,string>")
    stop_words = " ".join(
        [*StopWordsRemover.loadDefaultStopWords("english"), *GENERIC_ERROR_WORDS]
    )
    translated = transform("words", lambda word: coalesce(translations[word], word))
    terms = array_except(translated, split(lit(stop_words), " "))
    # Use a digest as the join key so that exploded rows do not each carry the whole word list.
    digest = sha2(concat_ws(" ", "status_kind", "words"), 256)
    word_lists = materialize(
        messages.groupBy(*_WORDS_KEYS).agg(
            count("*").alias("count"),
            F.min("message").alias("example"),
            digest.alias("digest"),
        )
    )
    tokens = word_lists.select(
        "digest", "count", posexplode_outer(terms).alias("place", "word")
    )
    frequencies = tokens.groupBy("word").agg(F.sum("count").alias("frequency"))
    token_stats = (
        adaptive_join(tokens, frequencies, ["word"])
        .groupBy("digest")
        .agg(
            sort_array(collect_list(struct("place", "word", "frequency"))).alias(
                "uses"
            ),
            median("frequency").alias("typical"),
        )
    )
    keywords = F.filter(
        "uses", lambda token: token["frequency"] * VALUE_RARITY > col("typical")
    )
    return word_lists.join(
        token_stats.select("digest", keywords["word"].alias("wording")), "digest"
    )


def _with_features(wordings: DataFrame) -> DataFrame:
    """Add unit vectors whose dot product is the weighted similarity of wording and status."""
    df = wordings.withColumn("status", array("status_kind"))
    for name in ("wording", "status"):
        hashing_tf = HashingTF(
            numFeatures=NUM_TERM_FEATURES, inputCol=name, outputCol=f"{name}_terms"
        )
        normalizer = Normalizer(inputCol=f"{name}_terms", outputCol=f"{name}_unit")
        df = normalizer.transform(hashing_tf.transform(df))
    assembler = VectorAssembler(
        inputCols=["wording_unit", "status_unit"], outputCol="both"
    )
    df = assembler.transform(df)
    for kind, text_weight in (
        ("refusal", TEXT_SHARE_OF_REFUSALS),
        ("fault", TEXT_SHARE_OF_FAULTS),
    ):
        weights = np.sqrt([text_weight, 1 - text_weight]).repeat(NUM_TERM_FEATURES)
        scaler = ElementwiseProduct(scalingVec=weights, inputCol="both", outputCol=kind)
        df = scaler.transform(df)
    is_rejection = col("status_kind").startswith("4")
    features = when(is_rejection, col("refusal")).otherwise(col("fault"))
    return df.select(*wordings.columns, features.alias("features"))


def _cluster_wordings(
    wordings: DataFrame, max_causes: int, min_similarity: float
) -> DataFrame:
    """Cluster the wordings and add a `cause_id` column."""
    vectors = materialize(_with_features(wordings))
    if vectors.isEmpty():
        return wordings.withColumn("cause_id", lit(0))
    model = KMeans(
        k=max_causes, distanceMeasure="cosine", weightCol="count", seed=1
    ).fit(vectors)
    cluster_to_cause = lit(
        _merge_similar_centres(np.array(model.clusterCenters()), min_similarity)
    )
    cause_id = cluster_to_cause[col("prediction")].alias("cause_id")
    return model.transform(vectors).select(*wordings.columns, cause_id)


def _merge_similar_centres(centres: np.ndarray, min_similarity: float) -> list[int]:
    """Merge centres by complete linkage on cosine similarity and return their 1-based group ids."""
    unit_vectors = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    similarity = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarity, -np.inf)
    group_ids = np.arange(len(centres))
    while similarity.max() >= min_similarity:
        target, source = np.unravel_index(similarity.argmax(), similarity.shape)
        group_ids[group_ids == source] = target
        similarity[target] = similarity[:, target] = np.minimum(
            similarity[target], similarity[source]
        )
        similarity[source] = similarity[:, source] = -np.inf
    return (np.unique(group_ids, return_inverse=True)[1] + 1).tolist()


def cluster_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the error messages of failed calls and label each with its root cause."""
    return assign_error_causes(InputTables(spark, data_dir).responses)
