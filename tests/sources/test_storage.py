from functools import partial

import pytest

from ogive.operators import cleaning
from ogive.sources.outputs import VersionedTable
from ogive.sources.workspace import InvalidWorkspaceError, Workspace
from tests.support.frames import to_sorted_pandas, make_df

CLEANING_STEPS = [
    partial(cleaning.drop_missing_rows, column="a"),
    partial(cleaning.fill_mean, column="b"),
]


@pytest.fixture
def workspace(spark, folder):
    make_df(spark, a=[1, None, 3], b=[2.0, 10.0, None]).write.parquet(
        (folder / "source").path
    )
    return Workspace.create(folder / "workspace", (folder / "source").path)


def test_failed_write_preserves_previous_version(spark, folder):
    table = VersionedTable(folder)
    table.write(spark.range(3))
    with pytest.raises(Exception, match="interrupted"):
        table.write(
            spark.range(0, 8, 1, 4).selectExpr(
                "IF(id = 7, raise_error('interrupted'), id) AS id"
            )
        )
    assert table.latest().count() == 3
    assert table.write(spark.range(5)).count() == table.latest().count() == 5


def test_appends_and_explicit_version_writes_are_idempotent(spark, folder):
    table = VersionedTable(folder)
    for end in (3, 3, 5):
        table.append_new(spark.range(end), ["id"])
    for _ in range(2):
        table.write(spark.range(5, 7), version=10)
    assert to_sorted_pandas(table.all_parts("version"), "id").version.tolist() == [
        1,
        1,
        1,
        3,
        3,
        10,
        10,
    ]


def test_workspace_resumes_after_last_saved_step(workspace):
    workspace.catch_up(CLEANING_STEPS[:1])
    resumed = Workspace.open(workspace.folder)
    resumed.catch_up(CLEANING_STEPS)
    assert to_sorted_pandas(resumed.working).b.tolist() == [2, 2]
    assert to_sorted_pandas(resumed.log_table(), "step").rows_before.tolist() == [3, 2]
    assert to_sorted_pandas(resumed.original).isna().sum().sum() == 2


def test_upload_assigns_row_ids_and_resets_workspace(spark, workspace):
    workspace.catch_up(CLEANING_STEPS[:1])
    Workspace.upload(workspace.folder, spark.range(20))
    reopened = Workspace.open(workspace.folder)
    assert (to_sorted_pandas(reopened.working).id.tolist(), reopened.log) == (
        list(range(20)),
        [],
    )


def test_changes_and_resets_discard_saved_models(workspace):
    for operation in (partial(workspace.catch_up, CLEANING_STEPS[:1]), workspace.reset):
        workspace.model_folder.write_text("model", "")
        operation()
        assert not Workspace.open(workspace.folder).model_folder.names()
    assert (workspace.working.count(), workspace.log) == (3, [])


def test_write_conflict_rejects_second_writer(workspace):
    stale_workspace = Workspace.open(workspace.folder)
    workspace.reset()
    with pytest.raises(FileExistsError):
        stale_workspace.reset()


# The corruption of the saved state is synthetic.
@pytest.mark.parametrize(
    "intact, damaged, message",
    [
        ('"log"', '"lo', "damaged"),
        ('"format": 1', '"format": 9', "format 9"),
        ("/source", "/elsewhere", "gone"),
    ],
)
def test_invalid_saved_state_is_rejected(workspace, intact, damaged, message):
    state_folder = workspace.folder / "state"
    state_folder.write_text(
        "00000002.json",
        state_folder.read_text("00000001.json").replace(intact, damaged),
    )
    with pytest.raises(InvalidWorkspaceError, match=message):
        Workspace.open(workspace.folder)
