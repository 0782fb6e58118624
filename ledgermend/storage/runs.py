"""Per-run folders that hold a run's state, staged requests, responses and reports."""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ledgermend.schemas import PAYMENT_SCHEMA
from ledgermend.storage.files import StoragePath
from ledgermend.storage.tables import VersionedTable

_STATE_FILE = "state.json"


@dataclass(frozen=True)
class RunState:
    """A run's progress. The run's files are valid only while `is_staged` is true."""

    is_staged: bool = False
    is_sending: bool = False
    next_request_id: int | None = None


def _path_property(name: str) -> property:
    return property(
        lambda run: f"{run.path}/{name}", doc=f"The path of the run's `{name}`."
    )


@dataclass(frozen=True)
class RunFolder:
    """The folder `<root>/run-<run_id>`. It contains decrypted addresses, so restrict access to it."""

    spark: SparkSession
    root: str
    run_id: int

    requests = _path_property("requests")
    manifest = _path_property("manifest")
    rejects = _path_property("rejects")
    proposed_script = _path_property("proposed_script")
    responses = _path_property("responses")
    audit_report = _path_property("audit_report")
    final_script = _path_property("final_script")

    @classmethod
    def all_under(cls, spark: SparkSession, root: str) -> list[RunFolder]:
        """List the runs under `root` that have a state file, ordered by run ID."""
        state_paths = StoragePath(spark, root).find(f"run-*/{_STATE_FILE}")
        run_ids = (
            int(path.split("/")[-2].removeprefix("run-")) for path in state_paths
        )
        return [cls(spark, root, run_id) for run_id in sorted(run_ids)]

    @classmethod
    def owning(cls, spark: SparkSession, path: str) -> RunFolder | None:
        """Return the run that owns the given request folder or file, or None if there is none."""
        match = re.fullmatch(
            r"(.*)/run-(-?\d+)/requests(/.*)?", StoragePath(spark, path).uri()
        )
        run = match and cls(spark, match[1], int(match[2]))
        return run if run and run._state_file().exists() else None

    @property
    def path(self) -> str:
        return f"{self.root}/run-{self.run_id}"

    def state(self) -> RunState:
        """Read the run state. A missing file, or one left empty by a crash, means not staged."""
        state_file = self._state_file()
        return RunState(
            **json.loads((state_file.exists() and state_file.read_text()) or "{}")
        )

    def begin_staging(self) -> None:
        """Invalidate staged output. Raises once sending has begun, as request IDs must stay stable."""
        state = self.state()
        if state.is_sending:
            raise ValueError(
                f"run {self.run_id} has begun sending and cannot be staged again"
            )
        if state.is_staged:
            self._record(RunState())

    def finish_staging(self, next_request_id: int) -> None:
        self._record(RunState(is_staged=True, next_request_id=next_request_id))

    def begin_sending(self) -> None:
        state = self.state()
        if not state.is_staged:
            raise ValueError(f"run {self.run_id} is not staged")
        if not state.is_sending:
            self._record(replace(state, is_sending=True))

    def read_manifest(self) -> DataFrame:
        return self.spark.read.parquet(self.manifest)

    def payment_snapshot(self) -> VersionedTable:
        """Return the snapshot of the payment table after the run is closed."""
        return VersionedTable(
            self.spark, f"{self.path}/payment_snapshot", PAYMENT_SCHEMA
        )

    def _record(self, state: RunState) -> None:
        self._state_file().write_text(json.dumps(asdict(state)))

    def _state_file(self) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{_STATE_FILE}")
