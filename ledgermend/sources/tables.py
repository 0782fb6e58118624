"""Readers for the input tables, which are stored in one folder as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgermend import schemas
from ledgermend.schemas import TableSchema, to_ddl
from ledgermend.tuning import PARSE_TASKS

TABLE_SCHEMAS: dict[str, TableSchema] = {
    "payment": schemas.PAYMENT_SCHEMA,
    "payment_process_rule_ref": schemas.RULE_SCHEMA,
    "payment_status_change": schemas.STATUS_CHANGE_SCHEMA,
    "repost_run": schemas.RUN_SCHEMA,
    "request_manifest": schemas.MANIFEST_SCHEMA,
    "post_response": schemas.RESPONSE_SCHEMA,
    "decrypt_reply": schemas.DECRYPT_REPLY_SCHEMA,
    "request_line": schemas.TEXT_LINE_SCHEMA,
    "update_script_line": schemas.TEXT_LINE_SCHEMA,
    "audit_report_line": schemas.TEXT_LINE_SCHEMA,
}


def _table(name: str, spread: bool = False) -> property:
    return property(
        lambda tables: tables.read(name, spread), doc=f"The table `{name}`."
    )


@dataclass(frozen=True)
class InputTables:
    """A folder of input tables, each a single Parquet file or a folder of Parquet files."""

    spark: SparkSession
    folder: str

    payments = _table("payment")
    rules = _table("payment_process_rule_ref")
    status_changes = _table("payment_status_change")
    runs = _table("repost_run")
    manifest = _table("request_manifest")
    responses = _table("post_response")
    decrypt_replies = _table("decrypt_reply")
    request_lines = _table("request_line", spread=True)
    script_lines = _table("update_script_line")
    report_lines = _table("audit_report_line")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table. Set `spread` to repartition an expensive-to-parse table per `PARSE_TASKS`."""
        df = self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            self.path(name)
        )
        num_partitions = PARSE_TASKS.of(self.spark) if spread else 0
        return df.repartition(num_partitions) if num_partitions else df
