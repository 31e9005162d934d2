"""An analyst's workspace: an immutable original table, a working table, and a log of the applied steps."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ogive.operators.steps import LOG_SCHEMA, StepResult, LogEntry, Step
from ogive.session import run_concurrently
from ogive.sources.files import Folder
from ogive.tables import ROW_ID, create_small_df

STATE_FORMAT = 1


class InvalidWorkspaceError(ValueError):
    """Raised when a workspace cannot be resumed from its saved state."""


@dataclass(frozen=True)
class _TableMetadata:
    path: str
    schema: dict


@dataclass(frozen=True)
class _WorkspaceState:
    format: int
    revision: int
    original: _TableMetadata
    working: _TableMetadata
    log: list[LogEntry]


class Workspace:
    """Persistent, crash-safe workspace state.

    Each change writes its table and log to a new directory and then creates the next numbered state
    file. Creating that file commits the change atomically, so it is never partially applied.
    """

    def __init__(self, folder: Folder, state: _WorkspaceState):
        self.folder = folder
        self._state = state

    @classmethod
    def create(
        cls, folder: Folder, source_path: str, schema: StructType | None = None
    ) -> "Workspace":
        """Create a workspace from the Parquet table at ``source_path``, limited to the columns in ``schema`` if given.

        The original table is referenced rather than copied, and is never modified.
        """
        original = _TableMetadata(
            source_path,
            (schema or folder.spark.read.parquet(source_path).schema).jsonValue(),
        )
        revision = len((folder / "state").names())
        workspace = cls(
            folder, _WorkspaceState(STATE_FORMAT, revision, original, original, [])
        )
        workspace.reset()
        return workspace

    @classmethod
    def resume(cls, folder: Folder, source_path: str) -> "Workspace":
        """Resume the saved workspace if it was created from ``source_path``; otherwise create a new one."""
        if (
            cls.exists(folder)
            and (workspace := cls.open(folder))._state.original.path == source_path
        ):
            return workspace
        return cls.create(folder, source_path)

    @classmethod
    def upload(cls, folder: Folder, df: DataFrame) -> "Workspace":
        """Create a workspace from any DataFrame, such as a loaded CSV file, by writing it as the original table.

        If ``row_id`` is missing, it is added with IDs that increase in read order but are not consecutive.
        """
        if ROW_ID not in df.columns:
            df = df.selectExpr(f"monotonically_increasing_id() AS {ROW_ID}", "*")
        source_path = (folder / "originals" / uuid.uuid4().hex).path
        df.write.parquet(source_path)
        return cls.create(folder, source_path, df.schema)

    @staticmethod
    def exists(folder: Folder) -> bool:
        """Return whether ``folder`` contains any saved state."""
        return bool((folder / "state").names())

    @classmethod
    def open(cls, folder: Folder) -> "Workspace":
        """Load the workspace from its latest state file."""
        state_files = (folder / "state").names()
        if not state_files:
            raise InvalidWorkspaceError(f"No workspace is saved in {folder.path}.")
        try:
            raw_state = json.loads((folder / "state").read_text(state_files[-1]))
            tables = _TableMetadata(**raw_state["original"]), _TableMetadata(
                **raw_state["working"]
            )
            log = [LogEntry(**entry) for entry in raw_state["log"]]
            state = _WorkspaceState(
                raw_state["format"], int(raw_state["revision"]), *tables, log
            )
        except (ValueError, KeyError, TypeError) as error:
            raise InvalidWorkspaceError(
                f"The saved state {state_files[-1]} in {folder.path} is damaged."
            ) from error
        if state.format != STATE_FORMAT:
            raise InvalidWorkspaceError(
                f"The saved state has format {state.format}, not {STATE_FORMAT}."
            )
        for table in tables:
            if not Folder(folder.spark, table.path).has(""):
                raise InvalidWorkspaceError(
                    f"The saved state names a table that is gone: {table.path}."
                )
        return cls(folder, state)

    @property
    def original(self) -> DataFrame:
        """The table as it was uploaded."""
        return self._read(self._state.original)

    @property
    def working(self) -> DataFrame:
        """The table after all logged steps."""
        return self._read(self._state.working)

    @property
    def log(self) -> list[LogEntry]:
        """The steps applied since the upload or the last reset, in order."""
        return list(self._state.log)

    @property
    def revision(self) -> int:
        """The revision number, incremented on creation and on every change or reset."""
        return self._state.revision

    @property
    def model_folder(self) -> Folder:
        """The directory for models fitted on the working table. Any change or reset invalidates them."""
        return self.folder / "models" / f"{self.revision:08d}"

    def log_table(self) -> DataFrame:
        """Return the log as a DataFrame, with steps numbered from 1."""
        return self._log_table(self._state.log)

    def save(self, result: StepResult) -> DataFrame:
        """Commit a step result as the working table, append its log entries, and return the written rows."""
        revision_dir = (
            self.folder
            / "revisions"
            / f"{self.revision + 1:08d}-{uuid.uuid4().hex[:8]}"
        )
        working = _TableMetadata(
            (revision_dir / "working").path, result.table.schema.jsonValue()
        )
        log = [*self._state.log, *result.entries]
        run_concurrently(
            lambda: result.table.write.parquet(working.path),
            lambda: self._log_table(log).write.parquet((revision_dir / "log").path),
        )
        self._commit(working, log)
        return self.working

    def catch_up(self, steps: Sequence[Step]) -> None:
        """Run and commit, in order, each step that is not yet in the log. Each step must log exactly one entry."""
        for step in steps[len(self._state.log) :]:
            self.save(step(self.working))

    def reset(self) -> None:
        """Revert to the original table and clear the log."""
        self._commit(self._state.original, [])

    def _commit(self, working: _TableMetadata, log: list[LogEntry]) -> None:
        state = replace(
            self._state, revision=self.revision + 1, working=working, log=log
        )
        (self.folder / "state").write_text(
            f"{state.revision:08d}.json", json.dumps(asdict(state))
        )
        self._state = state

    def _read(self, table: _TableMetadata) -> DataFrame:
        return self.folder.spark.read.schema(StructType.fromJson(table.schema)).parquet(
            table.path
        )

    def _log_table(self, log: list[LogEntry]) -> DataFrame:
        rows = [{"step": step, **asdict(entry)} for step, entry in enumerate(log, 1)]
        return create_small_df(self.folder.spark, rows, f"step int, {LOG_SCHEMA}")
