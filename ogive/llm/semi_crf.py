"""A semi-Markov conditional random field over candidate segments (Sarawagi and Cohen 2004).

A labelling segments a token sequence into entities of bounded length and single outside tokens. Its score is the sum of
each entity's span-level feature weights for its type, plus a transition weight for each pair of adjacent labels.
Label 0 is the outside label, and label ``k + 1`` is entity type ``k``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from ogive.llm.texts import lengths_to_offsets

OUTSIDE_LABEL = 0


class Segments(NamedTuple):
    """Candidate entities, each with a start token index, an exclusive end index and a row of feature ids."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class TrainingExample(NamedTuple):
    """A sequence of ``length`` tokens, its candidate segments, and the gold label of each candidate."""

    length: int
    segments: Segments
    labels: np.ndarray


@dataclass
class SemiMarkovCRF:
    """A model with ``weights`` of shape (features, entity types) and ``transitions`` of shape (labels, labels)."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, segments: Segments) -> np.ndarray:
        """Return the score of each candidate for each entity type."""
        return sum(self.weights[column] for column in segments.features.T)

    def viable(self, segments: Segments) -> list[tuple[int, int, int, float]]:
        """Return ``(start, end, label, score)`` for entities that could outscore labelling their tokens as outside."""
        transitions = self._relative_transitions()
        scores = self.scores(segments)
        scores = (
            scores
            - (segments.ends - segments.starts - 1)[:, None]
            * self.transitions[OUTSIDE_LABEL, OUTSIDE_LABEL]
        )
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        rows, types = np.nonzero(scores + max_gain[1:] > 0)
        columns = (
            segments.starts[rows],
            segments.ends[rows],
            types + 1,
            scores[rows, types],
        )
        return list(zip(*(column.tolist() for column in columns), strict=True))

    def best_entities(
        self, candidates: Sequence[tuple[int, int, int, float]]
    ) -> list[tuple[int, int, int]]:
        """Return ``(start, end, label)`` for each entity on the Viterbi path, decoding boundaries and types jointly.

        Only positions where a viable candidate starts or ends are visited, because the outside tokens in between do
        not change the score. The sequence is treated as padded with outside tokens on both sides.
        """
        transitions = self._relative_transitions().tolist()
        entities_by_start = {}
        for entity in candidates:
            entities_by_start.setdefault(entity[0], []).append(entity)
        states_by_end = {entity[1]: {} for entity in candidates}
        outside_state = (0.0, None)
        for position in sorted(entities_by_start.keys() | states_by_end.keys()):
            states = {OUTSIDE_LABEL: outside_state} | states_by_end.pop(position, {})
            for start, end, label, score in entities_by_start.get(position, ()):
                path_score, path = _best_predecessor(label, states, transitions)
                if (
                    label not in states_by_end[end]
                    or path_score + score > states_by_end[end][label][0]
                ):
                    states_by_end[end][label] = (
                        path_score + score,
                        ((start, end, label), path),
                    )
            outside_state = _best_predecessor(OUTSIDE_LABEL, states, transitions)

        entities, path = [], outside_state[1]
        while path:
            entity, path = path
            entities.append(entity)
        return entities[::-1]

    def gradient(
        self, examples: Sequence[TrainingExample]
    ) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood, active feature ids, their weight gradient and the transition gradient."""
        segments = Segments(
            *map(
                np.concatenate,
                zip(*(example.segments for example in examples), strict=True),
            )
        )
        labels = np.concatenate([example.labels for example in examples])
        seq_ids = np.repeat(
            np.arange(len(examples)), [len(example.labels) for example in examples]
        )
        lengths = np.array([example.length for example in examples])
        scores = self.scores(segments)
        loss, score_grad, expected_counts = _forward_backward(
            lengths, seq_ids, segments, scores, self.transitions
        )

        gold_rows = np.flatnonzero(labels)
        score_grad[gold_rows, labels[gold_rows] - 1] -= 1
        gold_counts = sum(
            _count_gold_transitions(example, len(self.transitions))
            for example in examples
        )
        loss -= (
            scores[gold_rows, labels[gold_rows] - 1].sum()
            + (gold_counts * self.transitions).sum()
        )
        active_ids, inverse = np.unique(segments.features, return_inverse=True)
        weight_grad = [
            np.bincount(inverse.ravel(), np.repeat(column, inverse.shape[1]))
            for column in score_grad.T
        ]
        return (
            loss,
            active_ids,
            np.column_stack(weight_grad),
            expected_counts - gold_counts,
        )

    def _relative_transitions(self) -> np.ndarray:
        return self.transitions - self.transitions[OUTSIDE_LABEL, OUTSIDE_LABEL]


def fit_crf(
    examples: Sequence[TrainingExample],
    num_features: int,
    num_types: int,
    epochs: int = 2,
    batch_size: int = 48,
    learning_rate: float = 0.5,
) -> SemiMarkovCRF:
    """Maximise the conditional likelihood with mini-batch AdaGrad, without shuffling the examples."""
    model = SemiMarkovCRF(
        np.zeros((num_features, num_types), np.float32),
        np.zeros((num_types + 1, num_types + 1)),
    )
    weight_sum_sq = np.full_like(model.weights, 0.1)
    transition_sum_sq = np.full_like(model.transitions, 1000.0)
    for start in list(range(0, len(examples), batch_size)) * epochs:
        _, active_ids, weight_grad, transition_grad = model.gradient(
            examples[start : start + batch_size]
        )
        weight_sum_sq[active_ids] += weight_grad**2
        transition_sum_sq += transition_grad**2
        model.weights[active_ids] -= (
            learning_rate * weight_grad / np.sqrt(weight_sum_sq[active_ids])
        )
        model.transitions -= (
            learning_rate * transition_grad / np.sqrt(transition_sum_sq)
        )
    return model


def _best_predecessor(
    label: int, states: dict[int, tuple], transitions: list[list[float]]
) -> tuple:
    candidates = (
        (score + transitions[prev_label][label], path)
        for prev_label, (score, path) in states.items()
    )
    return max(candidates, key=lambda candidate: candidate[0])


def _count_gold_transitions(example: TrainingExample, num_labels: int) -> np.ndarray:
    path = np.zeros(example.length + 2, int)
    is_continuation = np.zeros(example.length + 2, bool)
    for row in np.flatnonzero(example.labels):
        path[example.segments.starts[row] + 1] = example.labels[row]
        is_continuation[
            example.segments.starts[row] + 2 : example.segments.ends[row] + 1
        ] = True
    path = path[~is_continuation]
    return np.bincount(
        path[:-1] * num_labels + path[1:], minlength=num_labels**2
    ).reshape(num_labels, num_labels)


def _forward_backward(
    lengths: np.ndarray,
    seq_ids: np.ndarray,
    segments: Segments,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition functions, the entity marginals and the expected transition counts.

    The token boundaries of all sequences share one flat index, and each step advances every sequence by one token.
    """
    offsets = lengths_to_offsets(lengths + 1)
    starts = offsets[seq_ids] + segments.starts
    ends = offsets[seq_ids] + segments.ends
    last = offsets[1:] - 1
    # Forward log scores per boundary and label: paths that end with the label, and paths that transition into it.
    alpha_end, alpha_start = np.full((2, offsets[-1], len(transitions)), -np.inf)
    # Backward log scores per boundary and label: suffixes that start with the label, and suffixes that follow it.
    beta_start, beta_end = np.full((2, offsets[-1], len(transitions)), -np.inf)
    alpha_end[offsets[:-1], OUTSIDE_LABEL] = beta_start[last, OUTSIDE_LABEL] = 0

    for position in range(lengths.max() + 1):
        current = offsets[:-1][lengths >= position] + position
        outgoing = np.flatnonzero(segments.starts == position)
        alpha_start[current] = np.logaddexp.reduce(
            alpha_end[current, :, None] + transitions, axis=1
        )
        unfinished = offsets[:-1][lengths > position] + position
        alpha_end[unfinished + 1, OUTSIDE_LABEL] = alpha_start[
            unfinished, OUTSIDE_LABEL
        ]
        path_scores = alpha_start[starts[outgoing], 1:] + scores[outgoing]
        alpha_end[ends[outgoing], 1:] = np.logaddexp(
            alpha_end[ends[outgoing], 1:], path_scores
        )
    for position in range(lengths.max(), 0, -1):
        current = offsets[:-1][lengths >= position] + position
        incoming = np.flatnonzero(segments.ends == position)
        beta_end[current] = np.logaddexp.reduce(
            transitions + beta_start[current, None], axis=2
        )
        beta_start[current - 1, OUTSIDE_LABEL] = beta_end[current, OUTSIDE_LABEL]
        path_scores = scores[incoming] + beta_end[ends[incoming], 1:]
        beta_start[starts[incoming], 1:] = np.logaddexp(
            beta_start[starts[incoming], 1:], path_scores
        )

    log_z = alpha_start[last, OUTSIDE_LABEL]
    entity_probs = np.exp(
        alpha_start[starts, 1:] + scores + beta_end[ends, 1:] - log_z[seq_ids, None]
    )
    pair_probs = np.exp(
        (alpha_end - np.repeat(log_z, lengths + 1)[:, None])[:, :, None]
        + transitions
        + beta_start[:, None]
    )
    return log_z.sum(), entity_probs, pair_probs.sum(axis=0)
