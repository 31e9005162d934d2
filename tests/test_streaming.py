import pytest
from pyspark.errors import StreamingQueryException

from ogive.sources.outputs import BucketedTable
from ogive.streaming.inbox import Inbox
from ogive.streaming.sinks import AppendSink, UpsertSink
from tests.support.frames import to_sorted_pandas, make_df


class CrashingSink(UpsertSink):
    """A sink that fails after writing a micro-batch, before the stream commits it."""

    def _store(self, batch_df, batch_id):
        super()._store(batch_df, batch_id)
        raise OSError("The machine went away.")


@pytest.fixture
def inbox(folder):
    return Inbox(folder / "inbox", "row_id bigint, key string")


@pytest.fixture
def rows(spark):
    return make_df(spark, key=["a", "b", "a"] * 20 + ["once"])


def test_batch_replayed_after_crash_is_counted_once(folder, inbox, rows):
    read_stream = inbox.stream
    sink = UpsertSink(folder / "counts", ["key"], compaction_batches=2)
    backfill_batches = inbox.backfill(rows)
    next(backfill_batches)
    with pytest.raises(StreamingQueryException):
        CrashingSink(sink.folder, sink.key).drain(
            read_stream().groupBy("key").count(), state_partitions=2
        )
    for _ in backfill_batches:
        sink.drain(read_stream().groupBy("key").count())
    assert to_sorted_pandas(sink.read(), "key")["count"].to_dict() == {
        "a": 40,
        "b": 20,
        "once": 1,
    }


def test_interrupted_backfill_delivers_rows_exactly_once(folder, inbox, rows):
    sink = AppendSink(folder / "log")
    next(inbox.backfill(rows))
    for _ in inbox.backfill(rows):
        sink.drain(inbox.stream())
    assert to_sorted_pandas(sink.read()).equals(to_sorted_pandas(rows))


def test_empty_input_produces_empty_result(folder, inbox, rows):
    sink = UpsertSink(folder / "counts", ["key"])
    for _ in inbox.backfill(rows.limit(0)):
        sink.drain(inbox.stream().groupBy("key").count(), state_partitions=1)
    assert sink.read().isEmpty()


def test_streams_do_not_modify_session_config(spark, folder, inbox, rows):
    original_conf = spark.conf.getAll
    next(inbox.backfill(rows))
    UpsertSink(folder / "counts", ["key"]).drain(
        inbox.stream().groupBy("key").count(), state_partitions=1
    )
    assert spark.conf.getAll == original_conf


def test_incremental_backfill_delivers_only_new_rows_and_additional_duplicates(
    folder, inbox, rows
):
    for source_df in (
        rows.where("row_id < 30"),
        rows.union(rows.where("row_id = 7")),
        rows,
    ):
        list(inbox.backfill(source_df))
    sink = AppendSink(folder / "log")
    sink.drain(inbox.stream())
    assert sorted(row.row_id for row in sink.read().collect()) == sorted(
        [*range(61), 7]
    )


def test_update_rewrites_only_affected_bucket(folder, rows, tmp_path):
    table = BucketedTable(folder, "row_id bigint, key string", "row_id", buckets=8)
    table.update(
        rows.where("row_id > 0"),
        lambda existing_df, batch_df: existing_df.union(batch_df),
        version=0,
    )
    for _ in range(2):
        table.update(
            rows.where("row_id = 0"),
            lambda existing_df, batch_df: existing_df.union(batch_df),
            version=1,
        )
    assert [
        len(list(version_dir.glob("bucket=*")))
        for version_dir in sorted(tmp_path.glob("*/v*"))
    ] == [8, 1]
    assert to_sorted_pandas(table.read()).equals(to_sorted_pandas(rows))
