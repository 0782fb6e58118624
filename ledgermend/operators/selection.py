"""Filters for payments eligible for reposting and runs approved for sending."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, isnotnull, lit

from ledgermend.functions.text import is_approval
from ledgermend.functions.times import timestamp_literal
from ledgermend.operators.joins import lookup_join
from ledgermend.schemas import FAILED, POSTABLE_SCHEMA, ROUTE, STATUS, VENDOR_RULE


@dataclass(frozen=True)
class SelectionCriteria:
    """Filter criteria for a run. Strings must match exactly, and nulls never match."""

    status: str = FAILED
    billing_application: str = "ENS"
    created_from: datetime = datetime(2025, 2, 1)
    rule: str = VENDOR_RULE

    def is_billed_here(self) -> Column:
        return col("billing_application_cd") == self.billing_application

    def is_recent(self) -> Column:
        return col("payment_create_dt") >= timestamp_literal(self.created_from)


def is_failed(status_col: str = STATUS) -> Column:
    """Return whether the status equals the posting error status; false for null."""
    return equal_null(status_col, lit(FAILED))


def select_recent_failures(
    payments_df: DataFrame, criteria: SelectionCriteria = SelectionCriteria()
) -> DataFrame:
    """Select payments for the basic export, without applying rules or deduplicating."""
    has_status = col(STATUS) == criteria.status
    return payments_df.where(
        has_status & criteria.is_billed_here() & criteria.is_recent()
    ).select(*POSTABLE_SCHEMA)


def get_allowed_routes(
    rules_df: DataFrame, criteria: SelectionCriteria = SelectionCriteria()
) -> DataFrame:
    """Return the source and channel pairs that allow reposting. May contain duplicates."""
    return rules_df.where(col("rule_nm") == criteria.rule).select(*ROUTE)


def filter_eligible_rows(
    payments_df: DataFrame,
    rules_df: DataFrame,
    criteria: SelectionCriteria = SelectionCriteria(),
) -> DataFrame:
    """Return recent failures with a vendor id and a matching rule. Supports streaming payments."""
    with_vendor_id_df = select_recent_failures(payments_df, criteria).where(
        isnotnull("vendor_payment_id")
    )
    return lookup_join(
        with_vendor_id_df, get_allowed_routes(rules_df, criteria), ROUTE, "left_semi"
    )


def select_eligible_payments(
    payments_df: DataFrame,
    rules_df: DataFrame,
    criteria: SelectionCriteria = SelectionCriteria(),
) -> DataFrame:
    """Select distinct payment rows for a full run. Differing rows with the same id are all kept."""
    return filter_eligible_rows(payments_df, rules_df, criteria).distinct()


def filter_approved_runs(df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the rows that belong to an approved run."""
    approved_runs_df = runs_df.where(is_approval("approval_answer")).select("run_id")
    return lookup_join(df, approved_runs_df, ["run_id"], "left_semi")


def select_with_sql(
    tables: Mapping[str, DataFrame], query: str, params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a user-supplied query over the named tables, binding `params` to its `:name` markers.

    The query runs as a subquery with the tables as common table expressions, so it is read-only
    and leaves no temporary views in the session. An invalid query raises immediately.
    """
    spark = next(iter(tables.values())).sparkSession
    ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    bound_params = {
        name: timestamp_literal(value) if isinstance(value, datetime) else value
        for name, value in (params or {}).items()
    }
    return spark.sql(
        f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)", args=bound_params, **tables
    )
