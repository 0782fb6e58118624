"""Group related payments and payer accounts using connected components over shared keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    when,
)

from ledgermend.functions.text import ascii_lower, trim_whitespace
from ledgermend.operators.components import connected_components, build_star_edges
from ledgermend.operators.decryption import Decryptor
from ledgermend.operators.joins import adaptive_join, lookup_join
from ledgermend.operators.selection import is_failed
from ledgermend.schemas import ACCOUNT, SETTLED, STATUS
from ledgermend.services import rehearsal_decryption
from ledgermend.sources.tables import InputTables
from ledgermend.storage.workspace import materialize


def related_payments(payments: DataFrame) -> DataFrame:
    """Group payment ids linked, directly or transitively, by vendor id or by account and order."""

    def is_non_empty(column: str) -> Column:
        return col(column) != ""

    keys = array(
        when(is_non_empty("vendor_payment_id"), array("vendor_payment_id")),
        when(
            is_non_empty(ACCOUNT) & is_non_empty("order_no"), array(ACCOUNT, "order_no")
        ),
    )
    is_settled = (col(STATUS) == SETTLED).alias("is_settled")
    keyed_df = materialize(
        payments.select("payment_id", keys.alias("keys"), is_settled)
    )
    node_keys = keyed_df.select(
        col("payment_id").alias("node"), explode("keys").alias("key")
    ).dropna()
    hubs = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("parent"), F.max("node").alias("highest"))
        .where("parent < highest")
        .drop("highest")
    )
    edges = build_star_edges(node_keys, ["key"], hubs)
    components = connected_components(edges).toDF("payment_id", "group_id")
    settled = keyed_df.where("is_settled").drop("keys").distinct()
    has_settled = (count("is_settled") > 0).alias("group_has_settled")
    group_stats = (
        components.join(settled, "payment_id", "left")
        .groupBy("group_id")
        .agg(count("*").alias("group_size"), has_settled)
    )
    return lookup_join(components, materialize(group_stats), ["group_id"], "inner")


def payer_clusters(
    payments: DataFrame, decryptor: Decryptor, max_accounts_per_address: int = 10
) -> DataFrame:
    """Assign every account to a cluster of accounts connected by shared email addresses.

    Addresses used by more than `max_accounts_per_address` accounts are ignored. They are treated
    as placeholders, such as no-reply addresses, that do not identify a payer.
    """
    failed_id = when(is_failed(), col("payment_id")).alias("failed_id")
    account_rows = materialize(
        payments.where(isnotnull(ACCOUNT))
        .select(ACCOUNT, "email_adrs", failed_id)
        .distinct()
    )
    emails = decryptor.decrypt(account_rows.select(ACCOUNT, "email_adrs"))
    node_addresses = materialize(
        emails.where(col("email_adrs").contains("@"))
        .select(
            col(ACCOUNT).alias("node"),
            ascii_lower(trim_whitespace("email_adrs")).alias("address"),
        )
        .distinct()
    )
    hubs = (
        node_addresses.groupBy("address")
        .agg(F.min("node").alias("parent"), count("*").alias("accounts"))
        .where(col("accounts").between(2, max_accounts_per_address))
        .drop("accounts")
    )
    edges = build_star_edges(node_addresses, ["address"], hubs)
    components = connected_components(edges).toDF(ACCOUNT, "cluster_id")

    def with_cluster_id(df: DataFrame) -> DataFrame:
        joined_df = adaptive_join(df, components, [ACCOUNT])
        return joined_df.withColumn("cluster_id", coalesce("cluster_id", ACCOUNT))

    accounts = materialize(with_cluster_id(account_rows.select(ACCOUNT).distinct()))
    cluster_sizes = accounts.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    failure_counts = (
        with_cluster_id(account_rows.dropna(subset="failed_id"))
        .groupBy("cluster_id")
        .agg(count_distinct("failed_id").alias("cluster_failed_payments"))
    )
    cluster_stats = cluster_sizes.join(failure_counts, "cluster_id", "left").fillna(0)
    return lookup_join(accounts, materialize(cluster_stats), ["cluster_id"], "inner")


def group_related_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group payment attempts for the same transaction and flag groups with a settled payment."""
    return related_payments(InputTables(spark, data_dir).payments)


def cluster_payer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by payer, so that one payer's failed payments are handled together."""
    return payer_clusters(
        InputTables(spark, data_dir).payments, Decryptor(rehearsal_decryption)
    )
