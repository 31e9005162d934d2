import re
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from ogive.llm import queries
from ogive.llm.tokenization import decode
from ogive.llm.vocabularies import PIECE_MODEL_FILE, TokenizerFile
from ogive.sources.outputs import JobOutputs
from tests.llm.support import collect_sorted_by_id, column, documents, prose
from tests.support.losses import losing_executors


def stored(spark, data_dir, texts):
    sources = pa.array([f"s{i % 2}" for i in range(len(texts))], pa.string())
    lengths = pa.array([text and len(text) for text in texts], pa.int64())
    docs = documents(
        spark,
        texts,
        lang=pa.nulls(len(texts), pa.string()),
        source=sources,
        n_chars=lengths,
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The password is synthetic.
    clean_texts = [prose(150, i) for i in range(20)]
    texts = [
        clean_texts[0] + "password=hunter2hunter2",
        *clean_texts[1:],
        clean_texts[1].title(),
        None,
        "short",
        "spam ham " * 100,
    ]
    encoded_df = corpus_pipeline.run(
        spark, stored(spark, tmp_path, texts), str(tmp_path / "out")
    )
    filtered_df, deduplicated_df, redacted_df, mixed_df = (
        JobOutputs(spark, str(tmp_path / "out")).read(name)
        for name, _ in corpus_pipeline.STAGES[:4]
    )

    assert {
        tuple(stage_df.columns)
        for stage_df in (filtered_df, deduplicated_df, redacted_df, mixed_df)
    } == {("doc_id", "text", "lang", "source", "n_chars")}
    assert column(filtered_df, "doc_id") == list(range(21)) and column(
        deduplicated_df, "doc_id"
    ) == list(range(20))
    assert column(redacted_df, "text") == [
        clean_texts[0] + "[REDACTED]",
        *clean_texts[1:],
    ]
    assert column(mixed_df, "doc_id") == sorted([*range(20), *range(0, 20, 2)])
    decoded_df = encoded_df.withColumn(
        "text", decode("token_ids", TokenizerFile.read(PIECE_MODEL_FILE))
    )
    assert collect_sorted_by_id(
        decoded_df.select(*mixed_df.columns)
    ) == collect_sorted_by_id(mixed_df)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    "job", [queries.simhash_groups, queries.source_mixture, queries.embedding_groups]
)
def test_results_are_unchanged_after_losing_all_executors(spark, small_data_dir, job):
    expected = collect_sorted_by_id(job(spark, small_data_dir))
    with losing_executors(spark) as executor_losses:
        assert collect_sorted_by_id(job(spark, small_data_dir)) == expected
    assert len(executor_losses) > 1


def test_readme_example_runs(spark, small_data_dir, capsys):
    (example,) = re.findall(
        r"```python\n(.*?)```",
        Path(queries.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )
    exec(example, {"spark": spark, "data_dir": small_data_dir})
    assert "true" in capsys.readouterr().out
