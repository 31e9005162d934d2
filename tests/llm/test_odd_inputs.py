"""Test how all document operators handle nulls, duplicate rows, empty input and conflicting column names."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from ogive.llm import (
    mixing,
    pii,
    quality_rules,
    secret_scan,
    simhash,
    substring_dedup,
    tokenization,
    toxicity,
)
from ogive.llm.additive_model import AdditiveModel, Term
from ogive.llm.quality_classifier import score_quality
from ogive.llm.vocabularies import get_fertility_tokenizer_files
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose

MIXTURE = mixing.MixtureConfig((1,), budget=2, min_shards=2)
CONFLICTING_COLUMN_NAMES = (
    "kept",
    "spans",
    "score",
    "fingerprint",
    "size",
    "row_key",
    "document",
    "redacted",
    "shard",
    "count",
    "a.b",
)

ROW_PRESERVING_OPERATORS = {
    "rules": lambda docs: quality_rules.apply_rules(
        docs, get_fertility_tokenizer_files()
    ),
    "quality": partial(
        score_quality,
        model=AdditiveModel(0, [Term((9,), [np.array([1.0])], np.array([-2.0, 2.0]))]),
    ),
    "secrets": secret_scan.scan_secrets,
    "personal_data": pii.scan_personal_data,
    "tokens": lambda docs: tokenization.encode(
        docs, get_fertility_tokenizer_files()[0]
    ),
    "mixture": lambda docs: mixing.plan_mixture(docs, MIXTURE).drop("shards"),
    "repeats": substring_dedup.remove_repeats,
    "toxicity": partial(
        toxicity.score_toxicity,
        model=toxicity.ToxicityModel(np.array([1]), np.array([1.0])),
    ),
    "simhash": simhash.near_duplicate_groups,
}
# Each value is (operator, expected count of the duplicated row, expected count of the row with a null ID).
DOCUMENT_RETURNING_OPERATORS = {
    "rules": (
        lambda docs: quality_rules.filter_by_rules(
            docs, get_fertility_tokenizer_files()
        ),
        2,
        1,
    ),
    "simhash": (simhash.drop_near_duplicates, 1, 1),
    "secrets": (secret_scan.redact_secrets, 2, 1),
    "personal_data": (pii.redact_personal_data, 2, 1),
    "mixture": (partial(mixing.mix_sources, mixture=MIXTURE), 4, 2),
}


@pytest.fixture(scope="module")
def odd(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(40_000, 0),
        prose(200, 1),
        prose(200, 1),
        prose(200, 2),
    ]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 77, 77, None]
    nulls = pa.nulls(len(texts), pa.string())
    return documents(
        spark,
        texts,
        ids,
        lang=nulls,
        source=nulls,
        **{name: [name] * len(texts) for name in CONFLICTING_COLUMN_NAMES},
    )


@pytest.mark.parametrize("name", ROW_PRESERVING_OPERATORS)
def test_returns_one_row_per_input_row(odd, name):
    rows = collect_sorted_by_id(ROW_PRESERVING_OPERATORS[name](odd))
    assert [row["doc_id"] for row in rows] == [
        row["doc_id"] for row in collect_sorted_by_id(odd)
    ]
    assert rows[0] | {"doc_id": 1} == rows[1]
    assert rows[-3] == rows[-2]


@pytest.mark.parametrize("name", ROW_PRESERVING_OPERATORS)
def test_empty_input_returns_empty_result(odd, name):
    assert ROW_PRESERVING_OPERATORS[name](odd.limit(0)).isEmpty()


@pytest.mark.parametrize("name", DOCUMENT_RETURNING_OPERATORS)
def test_preserves_document_schema_and_values(odd, name):
    operator, expected_duplicate_count, expected_null_id_count = (
        DOCUMENT_RETURNING_OPERATORS[name]
    )
    result_df = operator(odd)
    input_rows = collect_sorted_by_id(odd)
    rows = collect_sorted_by_id(result_df)
    assert result_df.dtypes == odd.dtypes and all(row in input_rows for row in rows)
    assert (rows.count(input_rows[-2]), rows.count(input_rows[-1])) == (
        expected_duplicate_count,
        expected_null_id_count,
    )
