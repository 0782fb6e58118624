"""Decryption of email addresses through the decryption service."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sha2, struct, to_json, when

from ledgermend.functions.json_values import (
    json_has,
    json_string,
    json_text,
    with_parsed_json,
)
from ledgermend.functions.text import looks_encrypted
from ledgermend.operators.dispatch import DECRYPTION_LIMITS, Limits, call_service
from ledgermend.operators.joins import semi_join, anti_join, lookup_join
from ledgermend.services import Service
from ledgermend.storage.workspace import materialize


def parse_replies(replies_df: DataFrame) -> DataFrame:
    """Add the parsed decryption result to rows of `token`, `status_code` and `reply_body`.

    `value` is the reply's `decrypted` field if present (even if null), falling back to its `data`
    field and then to the token itself. `taken_from` records which was used. `plain_value` holds
    the value only if the service returned it as a string.
    """
    success_body = when(col("status_code") < 400, col("reply_body"))

    def extract_result(extractor: Callable[[str], Column]) -> Column:
        decrypted = when(json_has("reply", "$.decrypted"), extractor("decrypted"))
        return decrypted.when(json_has("reply", "$.data"), extractor("data"))

    value = extract_result(lambda key: json_text("reply", "reply_body", f"$.{key}"))
    return with_parsed_json(replies_df, "reply", success_body).select(
        *replies_df.columns,
        value.otherwise(col("token")).alias("value"),
        extract_result(lit).otherwise("token").alias("taken_from"),
        extract_result(lambda key: json_string("reply", f"$.{key}")).alias(
            "plain_value"
        ),
    )


@dataclass(frozen=True)
class Decryptor:
    """A decryption client that first checks an optional `cache` of (`token`, `plain_value`)."""

    service: Service
    limits: Limits = DECRYPTION_LIMITS
    cache: DataFrame | None = None

    def resolve(self, df: DataFrame, column: str = "email_adrs") -> DataFrame:
        """Add `customer_email` and its `resolution`: resolved, unresolved or plain.

        The service is called eagerly, once per distinct value that looks encrypted. Values that
        cannot be decrypted are left unchanged.
        """
        tokens_df = df.select(col(column).alias("token")).where(
            looks_encrypted("token")
        )
        decrypted_df = materialize(self._answers(tokens_df.distinct())).select(
            col("token").alias(column),
            col("value").alias("_answer"),
            lit(True).alias("_is_resolved"),
        )
        is_resolved = col("_is_resolved")
        email = when(is_resolved, col("_answer")).otherwise(col(column))
        resolution = (
            when(is_resolved, "resolved")
            .when(looks_encrypted(column), "unresolved")
            .otherwise("plain")
        )
        return (
            lookup_join(df, decrypted_df, [column])
            .withColumns({"customer_email": email, "resolution": resolution})
            .drop("_answer", "_is_resolved")
        )

    def decrypt(self, df: DataFrame, column: str = "email_adrs") -> DataFrame:
        """Replace the values of `column` with their decrypted values."""
        resolved_df = self.resolve(df, column).withColumn(column, col("customer_email"))
        return resolved_df.select(df.columns)

    def _answers(self, tokens_df: DataFrame) -> DataFrame:
        if self.cache is None:
            return self._ask(tokens_df)
        cache_df = self.cache.select("token", col("plain_value").alias("value"))
        fetched_df = self._ask(anti_join(tokens_df, cache_df, ["token"]))
        return fetched_df.unionByName(semi_join(cache_df, tokens_df, ["token"]))

    def _ask(self, tokens_df: DataFrame) -> DataFrame:
        requests_df = tokens_df.withColumns(
            {
                "request": to_json(struct(col("token").alias("data"))),
                "call_key": sha2("token", 256),
                "request_id": lit(None).cast("string"),
                "attempt": lit(1),
            }
        )
        replies_df = call_service(requests_df, self.service, self.limits)
        parsed_df = parse_replies(
            replies_df.withColumnRenamed("response_body", "reply_body")
        )
        return parsed_df.where(col("taken_from") != "token").select("token", "value")
