"""SentencePiece tokenisation using Viterbi decoding over an Aho-Corasick automaton of the vocabulary."""

import math
from collections import deque
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import sentencepiece

SPACE_MARK = "▁"
UNKNOWN_PIECE_PENALTY = 10.0
MAX_CACHED_PAIRS = 1 << 18
MAX_SHARED_PREFIX = 16

# Sentinel piece id for the start of a word and for out-of-vocabulary characters.
_NO_PIECE = -1


class AhoCorasickAutomaton:
    """A trie of vocabulary pieces with failure and output links (Aho and Corasick 1975). State 0 is the root.

    ``outputs[state]`` is a linked list of the pieces that end at that state, longest first. Each node is ``(id, length,
    score, next node)``, and None terminates the list.
    """

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self.children: list[dict[str, int]] = [{}]
        terminals = {}
        for piece, piece_id in ids.items():
            state = 0
            for character in piece:
                state = self.children[state].setdefault(character, len(self.children))
                if state == len(self.children):
                    self.children.append({})
            terminals[state] = (piece_id, len(piece), scores[piece_id])

        self.failures = [0] * len(self.children)
        self.outputs: list[tuple | None] = [None] * len(self.children)
        queue = deque(self.children[0].values())
        while queue:
            state = queue.popleft()
            suffix_outputs = self.outputs[self.failures[state]]
            self.outputs[state] = (
                (*terminals[state], suffix_outputs)
                if state in terminals
                else suffix_outputs
            )
            for character, child in self.children[state].items():
                self.failures[child] = self.step(self.failures[state], character)
                queue.append(child)

    def step(self, state: int, character: str) -> int:
        """Return the next state after consuming ``character``."""
        while state and character not in self.children[state]:
            state = self.failures[state]
        return self.children[state].get(character, 0)


class MergeBoundaries(dict):
    """Maps a pair of piece ids to whether byte-pair encoding (BPE) of their concatenation yields exactly those pieces.

    A sequence is the BPE encoding of its text if and only if this holds for every adjacent pair (Berglund and van der
    Merwe 2023). Results are computed lazily and cached.
    """

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self._scores = {piece: scores[piece_id] for piece, piece_id in ids.items()}
        self._pieces = {piece_id: piece for piece, piece_id in ids.items()}
        self._histories = {}

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        left, right = pair
        is_reachable = self._history(right)[-1][0] == self._pieces[right]
        self[pair] = is_valid = is_reachable and (
            left == _NO_PIECE or self._stay_apart(left, right)
        )
        return is_valid

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both pieces' merges in priority order, and return False if a cross-boundary merge would apply first."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left_steps)
            else:
                head, _, right_score = next(right_steps)

    def _history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return ``(first symbol, last symbol, next merge score)`` for each BPE merge step of a piece."""
        if piece_id not in self._histories:
            symbols = list(self._pieces[piece_id])
            steps = []
            best_score = 0.0
            while best_score > -math.inf:
                merge_scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in pairwise(symbols)
                ] or [-math.inf]
                best_score = max(merge_scores)
                steps.append((symbols[0], symbols[-1], best_score))
                merge_idx = merge_scores.index(best_score)
                symbols[merge_idx : merge_idx + 2] = [
                    "".join(symbols[merge_idx : merge_idx + 2])
                ]
            self._histories[piece_id] = steps
        return self._histories[piece_id]


class PieceModel:
    """Segments normalised text using the pieces and scores of a SentencePiece model file.

    For a unigram model, the path with the highest total score is selected. A BPE model's scores are integer merge ranks,
    and a language model trained with it has only seen canonical BPE sequences, so ``canonical`` restricts its paths to
    the pairs allowed by :class:`MergeBoundaries`. In both cases the ids match those of the SentencePiece library.
    """

    def __init__(self, model: bytes, canonical: bool = True):
        self.processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        all_ids = list(range(len(processor)))
        pieces = processor.id_to_piece(all_ids)
        scores = processor.get_score(all_ids)
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        special_mask = map(
            any, zip(*(check(all_ids) for check in special_checks), strict=True)
        )
        ids = {
            pieces[i]: i for i, is_special in enumerate(special_mask) if not is_special
        }

        self.splits_at_spaces = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in ids
        )
        self._automaton = AhoCorasickAutomaton(ids, scores)
        is_bpe = all(score.is_integer() for score in scores)
        self._boundaries = (
            MergeBoundaries(ids, scores) if canonical and is_bpe else None
        )
        self._unknown_score = min(scores) - UNKNOWN_PIECE_PENALTY
        self._characters = {piece for piece in ids if len(piece) == 1}
        self._byte_ids = [
            i for i, is_byte in enumerate(processor.is_byte(all_ids)) if is_byte
        ]

    def segment(self, words: Sequence[str]) -> list[list[int]]:
        """Return the piece ids on each word's Viterbi path, in a single pass. Ties favour the longer final piece.

        Each word reuses the states and scores of the prefix it shares with the previous word, so sorted input is
        fastest.
        """
        children = self._automaton.children
        outputs = self._automaton.outputs
        step = self._automaton.step
        boundaries = self._boundaries
        characters = self._characters
        neg_inf = -math.inf
        # Per position: the automaton state, and the best path's score, last piece and last piece length.
        states = [0]
        path_scores = [0.0]
        pieces = [_NO_PIECE]
        lengths = [0]
        paths = []
        for word, prefix_len in zip(words, _common_prefix_lengths(words), strict=True):
            del (
                states[prefix_len + 1 :],
                path_scores[prefix_len + 1 :],
                pieces[prefix_len + 1 :],
                lengths[prefix_len + 1 :],
            )
            state = states[-1]
            for character in word[prefix_len:]:
                state = children[state].get(character) or step(state, character)
                best_score = (
                    neg_inf
                    if character in characters
                    else path_scores[-1] + self._unknown_score
                )
                best_piece, best_length = _NO_PIECE, 1
                link = outputs[state]
                while link:
                    piece, length, score, link = link
                    path_score = path_scores[-length] + score
                    if path_score > best_score and (
                        boundaries is None or boundaries[pieces[-length], piece]
                    ):
                        best_score = path_score
                        best_piece = piece
                        best_length = length
                        if boundaries is not None:
                            # The BPE encoding of a text is unique, so no shorter piece can end a valid path here.
                            break
                states.append(state)
                path_scores.append(best_score)
                pieces.append(best_piece)
                lengths.append(best_length)
            paths.append(self._trace_back(word, pieces, lengths))
        return paths

    def _trace_back(
        self, word: str, pieces: list[int], lengths: list[int]
    ) -> list[int]:
        path, end = [], len(word)
        while end:
            if pieces[end] != _NO_PIECE:
                path.append(pieces[end])
            elif self._byte_ids:
                path += [
                    self._byte_ids[byte] for byte in reversed(word[end - 1].encode())
                ]
            elif path[-1:] != [self.processor.unk_id()]:
                path.append(self.processor.unk_id())
            end -= lengths[end]
        path.reverse()
        return path


def _common_prefix_lengths(words: Sequence[str]) -> list[int]:
    """Return the length of each word's common prefix with the previous word, capped at :data:`MAX_SHARED_PREFIX`."""
    prefixes = (
        np.array(["", *words], f"U{MAX_SHARED_PREFIX}")
        .view(np.uint32)
        .reshape(-1, MAX_SHARED_PREFIX)
    )
    return (
        np.logical_and.accumulate(
            (prefixes[1:] == prefixes[:-1]) & (prefixes[1:] > 0), axis=1
        )
        .sum(axis=1)
        .tolist()
    )
