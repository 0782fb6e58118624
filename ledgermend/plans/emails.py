"""Jobs that detect and decrypt encrypted email values and cache the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, struct

from ledgermend.functions.text import is_base64, is_hex
from ledgermend.functions.times import epoch_micros
from ledgermend.operators.decryption import parse_replies
from ledgermend.plans.rehearsal import REHEARSAL_DECRYPTOR
from ledgermend.sources.tables import InputTables
from ledgermend.storage.tables import KeyedTable
from ledgermend.storage.workspace import materialize, new_folder_path


class DecryptCache(KeyedTable):
    """Latest decrypted value per token. Pass `read()` to a `Decryptor` to avoid repeat calls."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = {
            "token": "string",
            "plain_value": "string",
            "call_id": "bigint",
            "called_at": "timestamp_ntz",
            "first_called_at": "timestamp_ntz",
        }
        super().__init__(spark, path, schema, keys=["token"])

    def load(self, replies: DataFrame) -> None:
        """Upsert logged calls, ignoring failures. Batches may overlap and arrive out of order."""
        successful = parse_replies(replies).where(isnotnull("plain_value"))
        entries = _get_latest_per_token(
            successful.withColumn("first_called_at", col("called_at"))
        )
        self.merge(materialize(entries), _get_latest_per_token)

    def backfill(self, replies: DataFrame, num_batches: int = 3) -> None:
        """Upsert a large call log in batches that span equal time ranges, oldest first."""
        called_at_us = epoch_micros(col("called_at"))
        min_us, max_us = replies.agg(F.min(called_at_us), F.max(called_at_us)).first()
        if min_us is None:
            return
        step_us = (max_us - min_us) // num_batches + 1
        for start_us in range(min_us, max_us + 1, step_us):
            self.load(
                replies.where(called_at_us.between(start_us, start_us + step_us - 1))
            )


def _get_latest_per_token(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("token")
        .agg(
            F.max(struct("called_at", "call_id", "plain_value")).alias("latest"),
            F.min("first_called_at").alias("first_called_at"),
        )
        .select("token", "latest.*", "first_called_at")
    )


def profile_encodings(df: DataFrame, column: str = "email_adrs") -> DataFrame:
    """Return each distinct value of a column with its encoding flags and row count."""
    return (
        df.groupBy(column)
        .count()
        .withColumns({"is_base64": is_base64(column), "is_hex": is_hex(column)})
        .withColumn("looks_encrypted", col("is_base64") | col("is_hex"))
        .withColumn("payment_rows", col("count"))
        .drop("count")
    )


def find_conflicting_tokens(replies: DataFrame) -> DataFrame:
    """Return tokens that decrypted to more than one value, without exposing the plaintext."""
    value_counts = (
        parse_replies(replies)
        .where(isnotnull("plain_value"))
        .groupBy("token", "plain_value")
        .agg(
            count("*").alias("calls"),
            F.max(struct("called_at", "call_id")).alias("latest"),
        )
    )
    return (
        value_counts.groupBy("token")
        .agg(
            count("*").alias("answers"),
            F.sum("calls").alias("good_calls"),
            max_by("calls", "latest").alias("calls_for_latest_answer"),
            F.max("latest.called_at").alias("last_called_at"),
        )
        .where("answers > 1")
    )


def classify_encoded_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored email values that look encrypted, to estimate the number of decryption calls."""
    return profile_encodings(InputTables(spark, data_dir).payments)


def resolve_encrypted_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt the email of every payment row, with one call per distinct encrypted value."""
    payments = InputTables(spark, data_dir).payments
    return REHEARSAL_DECRYPTOR.resolve(payments.select("payment_id", "email_adrs"))


def extract_decrypt_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value extracted from each logged decryption call, along with its source."""
    replies = parse_replies(InputTables(spark, data_dir).decrypt_replies)
    return replies.select("call_id", "token", "value", "taken_from")


def find_disputed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens whose cached value is unreliable because their logged replies conflict."""
    return find_conflicting_tokens(InputTables(spark, data_dir).decrypt_replies)


def upsert_decrypt_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the decryption cache from the call log and return its contents."""
    cache = DecryptCache(spark, new_folder_path(spark, "decrypt-cache"))
    cache.backfill(InputTables(spark, data_dir).decrypt_replies)
    return cache.read()
