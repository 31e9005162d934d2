"""SentencePiece encoding and decoding of documents."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ogive.llm.batches import map_texts
from ogive.llm.piece_model import SPACE_MARK, PieceModel
from ogive.llm.texts import (
    TextBatch,
    WordCache,
    to_binary_array,
    to_token_id_array,
    lengths_to_offsets,
)
from ogive.llm.vocabularies import TokenizerFile

DECODE_BATCH_ROWS = 256


def encode(
    docs: DataFrame,
    model: TokenizerFile,
    canonical: bool = True,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each document, returning the ``keep`` columns plus ``token_ids``, ``n_tokens`` and ``round_trip``.

    Each task runs one Viterbi pass per distinct word, using an Aho-Corasick automaton over the pieces. See
    :class:`PieceModel` for details and for ``canonical``. No shuffle is required. Out-of-vocabulary characters fall
    back to bytes. Null and empty texts produce no tokens, and duplicate rows are preserved.

    ``round_trip`` is true if the ids decode to the original text. This holds unless the model normalizes the text or
    the text contains the model's whitespace marker, U+2581.
    """

    def make_kernel():
        encoder = Encoder(model, canonical)
        decoder = TokenDecoder(model)

        def kernel(texts: TextBatch) -> list:
            ids = encoder(texts)
            return [ids, pc.list_value_length(ids), pc.equal(decoder(ids), texts.array)]

        return kernel

    return map_texts(
        docs,
        make_kernel,
        "token_ids array<int>, n_tokens long, round_trip boolean",
        keep,
    )


def decode(token_ids: Column | str, model: TokenizerFile) -> Column:
    """Decode a column of token id lists to text.

    A null list decodes to an empty string. Control ids and null elements are skipped, out-of-vocabulary ids decode to
    the unknown token, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = TokenDecoder(model)
        for ids in batches:
            yield from (
                decoder(ids.slice(start, DECODE_BATCH_ROWS))
                for start in range(0, len(ids), DECODE_BATCH_ROWS)
            )

    return texts(token_ids)


class Encoder:
    """Encodes texts as token id lists. If no piece spans a word boundary, Viterbi runs on each word independently."""

    def __init__(self, model: TokenizerFile, canonical: bool = True):
        self._model = piece_model = PieceModel(model.content, canonical)
        self._cache = WordCache(
            lambda words: to_token_id_array(
                piece_model.segment([w.replace(" ", SPACE_MARK) for w in words])
            )
        )

    def __call__(self, texts: TextBatch) -> pa.ListArray:
        normalize = self._model.processor.normalize
        normalized_texts = [
            normalize(text).replace(SPACE_MARK, " ") for text in texts.array.to_pylist()
        ]
        batch = TextBatch(pa.array(normalized_texts, pa.large_string()))
        is_boundary = np.zeros(len(batch.data) + 1, bool)
        if self._model.splits_at_spaces:
            is_space = batch.data == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[batch.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(batch.data, word_offsets).dictionary_encode()
        return self._cache.tokens(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, batch.offsets),
        )


class TokenDecoder:
    """Decodes token id lists to texts by concatenating the bytes of their pieces."""

    def __init__(self, model: TokenizerFile):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.content)
        all_ids = list(range(len(processor)))
        self._unknown = processor.unk_id()
        self._is_control = np.array(processor.is_control(all_ids))
        dummy_prefix = (
            SPACE_MARK if processor.normalize("a").startswith(SPACE_MARK) else ""
        )
        pieces = list(
            zip(processor.id_to_piece(all_ids), processor.is_byte(all_ids), strict=True)
        )
        pieces[self._unknown] = (processor.decode([self._unknown]), False)

        def piece_to_bytes(piece: str, is_byte: bool) -> bytes:
            return (
                bytes.fromhex(piece[3:-1])
                if is_byte
                else piece.replace(SPACE_MARK, " ").encode()
            )

        # The second half of the lookup table is for a text's first piece, and omits the space that encoding prepends.
        leading_pieces = [
            (piece.removeprefix(dummy_prefix), is_byte) for piece, is_byte in pieces
        ]
        self._spellings = pa.array(
            [piece_to_bytes(*piece) for piece in pieces + leading_pieces],
            pa.large_binary(),
        )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self._is_control)
        flat_ids = id_lists.flatten()
        ids = flat_ids.fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        skipped = np.flatnonzero(
            self._is_control[ids] | flat_ids.is_null().to_numpy(zero_copy_only=False)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = np.delete(ids, skipped)
        offsets = offsets - np.searchsorted(skipped, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        pieces = TextBatch(self._spellings.take(ids))
        texts = to_binary_array(pieces.data, pieces.offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
