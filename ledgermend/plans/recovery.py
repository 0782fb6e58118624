"""Recovery jobs that resume interrupted runs and rebuild missing requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from ledgermend.operators.decryption import Decryptor
from ledgermend.operators.dispatch import (
    POSTING_LIMITS,
    Limits,
    ResponseLog,
    request_call_key,
)
from ledgermend.operators.envelope import (
    build_requests,
    normalized_card_type,
    request_json,
)
from ledgermend.operators.joins import adaptive_join, anti_join, lookup_semi_join
from ledgermend.operators.lines import filter_valid_requests
from ledgermend.operators.responses import latest_call_agg, deduplicate_manifest
from ledgermend.operators.selection import is_failed, filter_approved_runs
from ledgermend.plans.rehearsal import REHEARSAL, REHEARSAL_DECRYPTOR
from ledgermend.schemas import FULL_PROFILE, POSTABLE_SCHEMA, REQUEST_KEY
from ledgermend.services import Service, rehearsal_posting
from ledgermend.sources.tables import InputTables
from ledgermend.storage.sinks import replace_partitions
from ledgermend.storage.workspace import materialize, new_folder_path

_REQUEST_KEY_COLUMNS = list(REQUEST_KEY)


def resume_runs(
    lines: DataFrame,
    manifest: DataFrame,
    log: ResponseLog,
    posting: Service,
    limits: Limits = POSTING_LIMITS,
) -> DataFrame:
    """Post the staged requests in `lines` that have no logged response of any status.

    If a request has duplicate lines, the first is sent. Returns every staged request with its
    payment id, a `sent_now` flag and its latest status code.
    """
    first_line = F.min(struct("file_name", "byte_offset", "request"))["request"]
    requests = (
        filter_valid_requests(lines)
        .groupBy(*_REQUEST_KEY_COLUMNS)
        .agg(first_line.alias("request"))
    )
    already_sent = (
        log.read()
        .select(*_REQUEST_KEY_COLUMNS, lit(False).alias("sent_now"))
        .distinct()
    )
    staged = materialize(
        requests.join(deduplicate_manifest(manifest), _REQUEST_KEY_COLUMNS)
        .join(already_sent, _REQUEST_KEY_COLUMNS, "left")
        .fillna({"sent_now": True})
        .withColumn("request", when(col("sent_now"), col("request")))
    )
    log.send(staged.where("sent_now").select("*", request_call_key()), posting, limits)
    statuses = (
        log.read()
        .groupBy(*_REQUEST_KEY_COLUMNS)
        .agg(latest_call_agg()["status_code"].alias("status_code"))
    )
    return staged.drop("request").join(statuses, _REQUEST_KEY_COLUMNS)


def rebuild_requests(
    manifest: DataFrame,
    lines: DataFrame,
    runs: DataFrame,
    payments: DataFrame,
    output_path: str,
    decryptor: Decryptor,
    origin_address: str,
) -> DataFrame:
    """Write new request files, partitioned by run, for manifest entries without a valid line.

    A request keeps its id and uses its run's start time and profile. It is rebuilt only if its
    payment is still failed and has exactly one version; otherwise its `outcome` is `not_due` or
    `ambiguous`. Returns every missing request, with request fields populated for the rebuilt ones.
    """
    missing_entries = anti_join(
        deduplicate_manifest(manifest),
        filter_valid_requests(lines),
        _REQUEST_KEY_COLUMNS,
    )
    missing = materialize(
        missing_entries.join(
            runs.select("run_id", "run_profile", "started_at"), "run_id"
        )
    )
    eligible = payments.where(is_failed() & isnotnull("payment_amt")).select(
        *POSTABLE_SCHEMA
    )
    payment_struct = struct(*(name for name in POSTABLE_SCHEMA if name != "payment_id"))
    versions = (
        lookup_semi_join(eligible, missing, ["payment_id"])
        .distinct()
        .groupBy("payment_id")
        .agg(count("*").alias("versions"), F.min(payment_struct).alias("payment"))
    )
    outcome = (
        when(isnull("versions"), "not_due")
        .when(col("versions") > 1, "ambiguous")
        .otherwise("rebuilt")
    )
    joined = adaptive_join(missing, versions, ["payment_id"])
    classified = materialize(
        joined.select(*missing.columns, outcome.alias("outcome"), "payment.*")
    )

    to_rebuild = classified.where(col("outcome") == "rebuilt")
    is_full_profile = col("run_profile") == FULL_PROFILE
    full_profile_rows = to_rebuild.where(is_full_profile).withColumn(
        "card_type_cd", normalized_card_type()
    )
    prepared = decryptor.decrypt(full_profile_rows).unionByName(
        to_rebuild.where(~is_full_profile)
    )
    requests = build_requests(
        prepared, col("started_at"), origin_address, keep=["run_id", "payment_amt"]
    )
    replace_partitions(
        requests.select("run_id", request_json()), output_path, "run_id", "text"
    )
    return classified.select(*_REQUEST_KEY_COLUMNS, "payment_id", "outcome").join(
        requests, _REQUEST_KEY_COLUMNS, "left"
    )


def resume_approved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume sending the approved runs, skipping requests that already have a response."""
    tables = InputTables(spark, data_dir)
    log = ResponseLog(spark, new_folder_path(spark, "responses"))
    log.adopt(tables.responses)
    lines = filter_approved_runs(tables.request_lines, tables.runs)
    return resume_runs(lines, tables.manifest, log, rehearsal_posting)


def rebuild_lost_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the requests missing from corrupt files, preserving their original ids."""
    tables = InputTables(spark, data_dir)
    results = rebuild_requests(
        tables.manifest,
        tables.request_lines,
        tables.runs,
        tables.payments,
        new_folder_path(spark, "rebuilt"),
        REHEARSAL_DECRYPTOR,
        REHEARSAL.origin_address,
    )
    detail_cols = ["payment_amt", "card_type", "business_name", "payment_process_date"]
    return results.select(*_REQUEST_KEY_COLUMNS, "payment_id", "outcome", *detail_cols)
