from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ogive.llm import pii, queries
from ogive.llm.pii_examples import generate_annotated_sentences
from ogive.llm.pii_patterns import find_pattern_spans
from ogive.llm.semi_crf import TrainingExample, Segments, SemiMarkovCRF
from tests.llm import brute_force
from tests.llm.support import collect_sorted_by_id, column, documents, prose

# All names, addresses and numbers in this file are synthetic.
FRAGMENTS = [
    "a",
    "@",
    ".",
    "b.c",
    "-",
    " ",
    "+1",
    "(",
    "1.2",
    "255",
    "256",
    "0007",
    "4111 1111",
    "11111111",
    "é",
    "\n",
]
TOKENS, TYPES = 6, 2


def enumerate_labellings(segments, position=0):
    """Yield every labelled segmentation of the tokens as a list of (segment index or None, label) pairs."""
    if position == TOKENS:
        yield []
        return
    yield from (
        [(None, 0), *rest] for rest in enumerate_labellings(segments, position + 1)
    )
    for segment_idx in np.flatnonzero(segments.starts == position):
        for label in range(1, TYPES + 1):
            yield from (
                [(segment_idx, label), *rest]
                for rest in enumerate_labellings(segments, segments.ends[segment_idx])
            )


def total(crf, segments, labelling):
    transitions = pairwise([0, *(label for _, label in labelling), 0])
    entity_scores = (
        crf.weights[segments.features[segment_idx], label - 1].sum()
        for segment_idx, label in labelling
        if label
    )
    return sum(crf.transitions[transition] for transition in transitions) + sum(
        entity_scores
    )


@pytest.fixture(params=range(8))
def problem(request):
    rng = np.random.default_rng(request.param)
    starts, ends = np.array(
        [(a, b) for a in range(TOKENS) for b in range(a + 1, min(a + 3, TOKENS) + 1)]
    ).T
    crf = SemiMarkovCRF(
        rng.normal(-0.5, 1, (9, TYPES)), rng.normal(size=(TYPES + 1, TYPES + 1))
    )
    return crf, Segments(starts, ends, rng.integers(9, size=(len(starts), 3)))


def test_decoding_finds_highest_scoring_labelling(problem):
    crf, segments = problem
    best_labelling = max(
        enumerate_labellings(segments),
        key=lambda labelling: total(crf, segments, labelling),
    )
    expected = [
        (segments.starts[segment_idx], segments.ends[segment_idx], label)
        for segment_idx, label in best_labelling
        if label
    ]
    assert crf.best_entities(crf.viable(segments)) == expected


def test_loss_matches_brute_force_and_gradient_matches_finite_differences(problem):
    crf, segments = problem
    labels = np.where((segments.starts == 1) & (segments.ends == 4), 2, 0)
    examples = [TrainingExample(TOKENS, segments, labels)] * 2
    loss, active_features, weight_grad, transition_grad = crf.gradient(examples)
    gold_score = total(
        crf, segments, [(None, 0), (labels.argmax(), 2), (None, 0), (None, 0)]
    )
    assert loss / 2 == pytest.approx(
        np.logaddexp.reduce(
            [
                total(crf, segments, labelling)
                for labelling in enumerate_labellings(segments)
            ]
        )
        - gold_score
    )
    crf.weights[active_features] -= 1e-7 * weight_grad
    crf.transitions -= 1e-7 * transition_grad
    squared_grad_norm = (weight_grad**2).sum() + (transition_grad**2).sum()
    assert (loss - crf.gradient(examples)[0]) / 1e-7 == pytest.approx(
        squared_grad_norm, rel=1e-4
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_find_leftmost_matches(text):
    assert sorted(find_pattern_spans(text)) == sorted(
        brute_force.pattern_spans(text, brute_force.PII_PATTERNS)
    )


def test_search_does_not_hang_on_long_character_runs():
    text = "a" * 500_000 + " @ " + "1" * 500_000 + ".1.1.1 jo@example.org"
    assert [
        mention.kind
        for mention in pii.starter_model().find(text)
        if not mention.learned
    ] == ["email"]


def test_crf_has_high_exact_match_f1_on_held_out_entities():
    pairs = [
        (set(pii.starter_model().entities(text)), set(spans))
        for text, spans in generate_annotated_sentences(400, seed=1)
    ]
    assert 2 * sum(len(predicted & gold) for predicted, gold in pairs) >= 0.97 * sum(
        len(predicted) + len(gold) for predicted, gold in pairs
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Please ask Dr. Alma Verhoef about it", [("name", "Alma Verhoef")]),
        (
            "call (415) 555-0134 or write to jo [at] example [dot] org today",
            [("phone", "(415) 555-0134"), ("email", "jo [at] example [dot] org")],
        ),
        (
            "then +1 (415) 555-0134 4111111111111111 was",
            [("phone", "+1 (415) 555-0134"), ("card", "4111111111111111")],
        ),
        (
            "she lives at 12 Elm Street, SSN 078-05-1120.",
            [("address", "12 Elm Street"), ("ssn", "078-05-1120")],
        ),
        (
            "On 2021-03-04 at 10:30, 1,250 people paid $19.99 for v2.10.1 under CC BY-NC 4.0 (order 4111111111111112).",
            [],
        ),
        (prose(2000, 0), []),
    ],
    ids=["name", "national", "run_together", "address", "harmless", "prose"],
)
def test_crf_detects_pii_missed_by_patterns_without_false_positives(text, expected):
    mentions = pii.starter_model().find(text)
    assert [
        (mention.kind, text[mention.start : mention.end])
        for mention in mentions
        if mention.learned
    ] == expected


def test_model_learns_new_entity_type_from_annotations(spark, monkeypatch):
    monkeypatch.setattr(pii, "STARTER_SENTENCES", 200)
    rows = [
        (f"badge QX{1000 + 37 * i}/B {prose(3, i)}", [("badge", 6, 14)])
        for i in range(100)
    ]
    rows += [(None, None), ("", None)]
    model = pii.train_pii_model(
        spark.createDataFrame(
            rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
        )
    )
    redacted_df = pii.redact_personal_data(
        documents(spark, ["é\nher badge QX9917/B and jo@example.org"]), model, "#"
    )
    assert column(redacted_df, "text") == ["é\nher badge # and #"]


def test_job_pattern_counts_and_digests_match_brute_force(
    spark, small_data_dir, corpus
):
    for document, row in zip(
        corpus,
        collect_sorted_by_id(queries.personal_data_spans(spark, small_data_dir)),
        strict=True,
    ):
        assert (
            row.items()
            >= brute_force.summarize_spans(
                document["text"], brute_force.PII_PATTERNS
            ).items()
        )
        matches = brute_force.pattern_spans(document["text"], brute_force.PII_PATTERNS)
        assert {":".join(map(str, span)) for span in matches} <= set(
            row["spans"].split(",")
        )
