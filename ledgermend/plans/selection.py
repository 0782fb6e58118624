"""Select the payments for a run with a configurable SQL query."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgermend.operators.selection import SelectionCriteria, select_with_sql
from ledgermend.schemas import POSTABLE_SCHEMA
from ledgermend.sources.tables import InputTables

DEFAULT_QUERY = f"""
SELECT DISTINCT {", ".join(POSTABLE_SCHEMA)}
FROM payment p
WHERE payment_status_cd = :status
  AND billing_application_cd = :billing_application
  AND payment_create_dt >= :created_from
  AND vendor_payment_id IS NOT NULL
  AND EXISTS (
    SELECT 1 FROM payment_process_rule_ref r
    WHERE r.rule_nm = :rule
      AND r.source_application_cd = p.source_application_cd
      AND r.input_channel_cd = p.input_channel_cd
  )
"""


@dataclass(frozen=True)
class ConfiguredQuery:
    """A Spark SQL query on `payment` and `payment_process_rule_ref`, with its parameter values."""

    text: str = DEFAULT_QUERY
    values: Mapping[str, Any] = field(
        default_factory=lambda: asdict(SelectionCriteria())
    )

    def select(self, payments: DataFrame, rules: DataFrame) -> DataFrame:
        tables = {"payment": payments, "payment_process_rule_ref": rules}
        return select_with_sql(tables, self.text, self.values)


def select_by_configured_query(
    spark: SparkSession, data_dir: str, query: ConfiguredQuery | None = None
) -> DataFrame:
    """Select payments with a SQL query. The default query selects the same rows as a full run."""
    tables = InputTables(spark, data_dir)
    return (query or ConfiguredQuery()).select(tables.payments, tables.rules)
