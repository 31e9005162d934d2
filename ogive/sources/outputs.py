"""Versioned storage for job output tables.

Every write goes to a new version directory and is committed only once Spark writes its ``_SUCCESS``
marker. A job that fails midway therefore leaves earlier versions readable, and a rerun deletes nothing.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ogive.functions.sql import quoted
from ogive.session import run_concurrently, get_shared_folder
from ogive.sources.files import Folder
from ogive.tables import create_small_df

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_SNAPSHOT_SUFFIX = "-whole"
_VERSION_NAME_PATTERN = rf"v([0-9]+)-[0-9a-f]{{8}}(?:{_SNAPSHOT_SUFFIX})?"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_log = logging.getLogger(__name__)


class VersionedTable:
    """A table stored as numbered versions, either full snapshots or incremental appends."""

    def __init__(self, folder: Folder, file_format: str = "parquet"):
        self.folder = folder
        self.file_format = file_format
        self._options = CSV_OPTIONS if file_format == "csv" else {}

    def versions(self) -> dict[int, str]:
        """Return the paths of committed versions, keyed by version number."""
        matches = (
            re.fullmatch(_VERSION_NAME_PATTERN, name) for name in self.folder.names()
        )
        committed = (
            match
            for match in matches
            if match and self.folder.has(f"{match[0]}/_SUCCESS")
        )
        return {int(match[1]): (self.folder / match[0]).path for match in committed}

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] | None = None,
        whole: bool = False,
    ) -> DataFrame:
        """Write ``df`` as the next version and return the written rows.

        Pass a batch number as ``version`` for idempotent writes; a committed version is not rewritten.
        Set ``whole`` to write a full snapshot that supersedes all earlier versions.
        """
        versions = self.versions()
        if version is None:
            version = max(versions, default=0) + 1
        path = versions.get(version)
        if path is None:
            path = (
                self.folder
                / f"v{version:08d}-{uuid.uuid4().hex[:8]}{_SNAPSHOT_SUFFIX if whole else ''}"
            ).path
            df.write.options(**self._options, **_SUCCESS_MARKER_OPTIONS).save(
                path, self.file_format, partitionBy=partition_by
            )
        return self.folder.spark.read.load(
            path, self.file_format, df.schema, **self._options
        )

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, so that reruns are idempotent."""
        if self.versions():
            df = df.join(self.all_parts().select(*key), list(key), "left_anti").select(
                *df.columns
            )
        self.write(df)

    def latest(self) -> DataFrame:
        """Read the latest version."""
        return self._read(self._paths()[-1:])

    def all_parts(self, version_column: str | None = None) -> DataFrame:
        """Read all versions not superseded by a full snapshot, optionally adding each row's version number."""
        df = self._read(self._paths())
        if version_column is None:
            return df
        version_sql = (
            f"regexp_extract(_metadata.file_path, '/{_VERSION_NAME_PATTERN}/[^/]*$', 1)"
        )
        return df.selectExpr("*", f"CAST({version_sql} AS BIGINT) AS {version_column}")

    def _paths(self) -> list[str]:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No table is stored in {self.folder.path}.")
        latest_snapshot = max(
            (
                version
                for version, path in versions.items()
                if path.endswith(_SNAPSHOT_SUFFIX)
            ),
            default=0,
        )
        return [
            versions[version]
            for version in sorted(versions)
            if version >= latest_snapshot
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        return self.folder.spark.read.load(paths, self.file_format, **self._options)


class BucketedTable:
    """A table hash-partitioned on one column, where each version holds only the changed buckets.

    The number of ``buckets`` must stay the same for the life of the table.
    """

    def __init__(self, folder: Folder, schema: str, column: str, buckets: int):
        self.folder = folder
        self.schema = schema
        self.buckets = buckets
        self._bucket = f"pmod(hash({quoted(column)}), {buckets}) AS bucket"
        self._versions = VersionedTable(folder / f"in-{buckets}-buckets")

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the latest version of the given buckets, or of all buckets by default."""
        remaining = {
            f"bucket={bucket}"
            for bucket in (range(self.buckets) if buckets is None else buckets)
        }
        paths = []
        for _, path in sorted(self._versions.versions().items(), reverse=True):
            matched = (
                remaining.intersection(Folder(self.folder.spark, path).names())
                if remaining
                else set()
            )
            paths += [f"{path}/{name}" for name in matched]
            remaining -= matched
        spark = self.folder.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_small_df(spark, [], self.schema)
        )

    def update(
        self,
        changes_df: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        version: int,
    ) -> None:
        """Rewrite the affected buckets with ``merge(existing_df, changes_df)``, which must not leave any empty."""
        affected_buckets = [
            bucket
            for (bucket,) in changes_df.selectExpr(self._bucket).distinct().collect()
        ]
        merged_df = merge(self.read(affected_buckets), changes_df).selectExpr(
            "*", self._bucket
        )
        self._versions.write(
            merged_df.hint("rebalance", "bucket"), version, partition_by=["bucket"]
        )


class JobOutputs:
    """A job's output tables, stored in ``output_dir`` or, by default, a new subdirectory of the shared directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = Folder(
            spark,
            output_dir or f"{get_shared_folder(spark)}/outputs/{uuid.uuid4().hex}",
        )
        _log.info("Job outputs are in %s", self.folder.path)

    def table(self, name: str, file_format: str = "parquet") -> VersionedTable:
        """Return the named output table."""
        return VersionedTable(self.folder / name, file_format)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of the named table."""
        return self.table(name).latest()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of the named table and return the written rows."""
        return self.table(name).write(df)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write new versions of several tables concurrently and return the written rows of each."""
        return run_concurrently(
            *(partial(self.write, name, df) for name, df in tables.items())
        )

    def export_csv(self, name: str, df: DataFrame) -> None:
        """Write a new version of the named table as CSV files with a header."""
        self.table(name, "csv").write(df)

    def warn(self, messages: Sequence[str]) -> None:
        """Log the job's warnings and write them to the ``warnings`` table, which is written even if empty."""
        for message in messages:
            _log.warning(message)
        self.write(
            "warnings",
            create_small_df(
                self.spark, [(message,) for message in messages], "warning string"
            ),
        )
