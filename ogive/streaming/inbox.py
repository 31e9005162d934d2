"""A streaming source over a Parquet landing directory, with backfill from an existing table."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ogive.sources.files import Folder
from ogive.sources.outputs import VersionedTable

BACKFILL_DELIVERIES = 3


class Inbox:
    """A landing zone where producers move complete Parquet directories matching ``schema`` into ``arrived``."""

    def __init__(self, folder: Folder, schema: str):
        self.arrived = folder / "arrived"
        self.schema = StructType.fromDDL(schema)
        self._pending = VersionedTable(folder / "pending")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over existing and future files in the landing directory."""
        reader = self.arrived.spark.readStream.schema(self.schema)
        return reader.option("recursiveFileLookup", "true").parquet(self.arrived.path)

    def backfill(
        self, df: DataFrame, num_batches: int = BACKFILL_DELIVERIES
    ) -> Iterator[None]:
        """Deliver rows missing from the landing directory, yielding after each batch so the caller can process it.

        Only new rows are added, even if the table has grown or its files were rewritten. Duplicate rows are
        preserved. An interrupted backfill is completed first.
        """
        df = df.to(self.schema)
        if self.arrived.names():
            yield
        yield from self._deliver_pending()
        if self.arrived.names():
            reader = self.arrived.spark.read.schema(self.schema)
            df = df.exceptAll(
                reader.parquet(self.arrived.path, recursiveFileLookup=True)
            )
        self._pending.write(
            df.selectExpr("*", f"pmod(xxhash64(*), {num_batches}) AS part"),
            partition_by=["part"],
        )
        yield from self._deliver_pending()
        if not self.arrived.names():
            # Deliver one batch even for an empty table, so that the stream creates its output.
            df.write.parquet((self.arrived / "empty").path)
            yield

    def _deliver_pending(self) -> Iterator[None]:
        for version, path in sorted(self._pending.versions().items()):
            staging_dir = Folder(self.arrived.spark, path)
            for name in staging_dir.names():
                staging_dir.move(
                    name, self.arrived, f"backfill-{version}-{name.replace('=', '-')}"
                )
                yield
