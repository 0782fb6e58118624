"""CLI configuration, loaded from a TOML file. See the README for an example."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgermend.operators.decryption import Decryptor
from ledgermend.operators.dispatch import DECRYPTION_LIMITS, POSTING_LIMITS, Limits
from ledgermend.operators.selection import SelectionCriteria, select_eligible_payments
from ledgermend.plans.emails import DecryptCache
from ledgermend.plans.selection import ConfiguredQuery
from ledgermend.plans.staging import RequestOptions
from ledgermend.schemas import PAYMENT_SCHEMA, RULE_SCHEMA
from ledgermend.services import (
    HttpService,
    Service,
    rehearsal_decryption,
    rehearsal_posting,
)
from ledgermend.sources.database import Database, conform
from ledgermend.sources.tables import InputTables
from ledgermend.storage.tables import VersionedTable


@dataclass(frozen=True)
class Settings:
    """Parsed config file sections. A section is required only by the commands that use it.

    A rehearsal (dry run) calls stub services and writes its runs to a separate folder, so mock
    responses can never be mistaken for real ones.
    """

    sections: Mapping[str, Mapping[str, Any]]
    is_rehearsal: bool = False

    @classmethod
    def load(cls, path: str, is_rehearsal: bool = False) -> Settings:
        return cls(tomllib.loads(Path(path).read_text(encoding="utf-8")), is_rehearsal)

    def runs_folder(self) -> str:
        return f"{self._value('folders', 'output')}/{'rehearsals' if self.is_rehearsal else 'runs'}"

    def criteria(self) -> SelectionCriteria:
        return SelectionCriteria(**self.sections.get("criteria", {}))

    def request_options(self) -> RequestOptions:
        return RequestOptions(
            **{"instant": datetime.now(UTC), **self._section("requests")}
        )

    def posting(self) -> tuple[Service, Limits]:
        return self._service("posting", rehearsal_posting, POSTING_LIMITS)

    def decryptor(self, spark: SparkSession) -> Decryptor:
        cache_path = self._section("folders").get("decrypt_cache")
        service = self._service("decryption", rehearsal_decryption, DECRYPTION_LIMITS)
        return Decryptor(
            *service,
            cache=DecryptCache(spark, cache_path).read() if cache_path else None,
        )

    def database(self) -> Database:
        return Database(**self._with_password("database"))

    def snapshots(self, spark: SparkSession) -> tuple[VersionedTable, VersionedTable]:
        """Return the payment and rule snapshot tables that `extract` writes."""
        folder = self._value("folders", "output")
        payments = VersionedTable(spark, f"{folder}/payment", PAYMENT_SCHEMA)
        return payments, VersionedTable(spark, f"{folder}/rules", RULE_SCHEMA)

    def inputs(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read payments and rules from the latest extract, or the input tables if no database is set."""
        if "database" not in self.sections:
            tables = InputTables(spark, self._value("folders", "tables"))
            return tables.payments, tables.rules
        payments, rules = self.snapshots(spark)
        if not (payments.exists() and rules.exists()):
            raise ValueError(
                "there is no snapshot of the database yet; run `extract` first"
            )
        return payments.read(), rules.read()

    def selection(self, spark: SparkSession) -> DataFrame:
        """Select a full run's payments using the configured query, or else the eligibility criteria."""
        if "query" not in self.sections:
            return select_eligible_payments(*self.inputs(spark), self.criteria())
        query_config = self._section("query")
        sql = self._value("query", "text")
        if query_config.get("in_database"):
            partition_column = query_config.get("split_by", "payment_id")
            df = self.database().query_in_parallel(spark, sql, partition_column)
            # Do not cast string IDs: they must reach the update script exactly as stored.
            id_override = (
                {"payment_id": "string"}
                if ("payment_id", "string") in df.dtypes
                else {}
            )
            return conform(df, {**PAYMENT_SCHEMA, **id_override})
        params = {**asdict(self.criteria()), **query_config.get("values", {})}
        return ConfiguredQuery(sql, params).select(*self.inputs(spark))

    def _service(
        self, name: str, stub: Service, limits: Limits
    ) -> tuple[Service, Limits]:
        if self.is_rehearsal:
            return stub, limits
        options = self._with_password(name)
        limits = replace(limits, **options.pop("limits", {}))
        return HttpService(**options), limits

    def _with_password(self, name: str) -> dict[str, Any]:
        """Return a section with `password_env` resolved to a `password` from the environment."""
        password = os.environ.get(self._value(name, "password_env"))
        options = {
            key: value
            for key, value in self._section(name).items()
            if key != "password_env"
        }
        return {**options, "password": password}

    def _section(self, name: str) -> Mapping[str, Any]:
        if name not in self.sections:
            raise ValueError(f"the configuration has no [{name}] section")
        return self.sections[name]

    def _value(self, section: str, key: str) -> Any:
        if key not in self._section(section):
            raise ValueError(f"the configuration has no `{key}` under [{section}]")
        return self.sections[section][key]
