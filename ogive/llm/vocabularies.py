"""Loading of public tokenizer files, and word-level encoders for their vocabularies."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken

from ogive.llm.texts import to_token_id_array, lengths_to_offsets
from ogive.validation import require

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Byte-level BPE only merges within these pre-tokens: contractions, letters, digits and other symbols.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file. It is serialized with each task, so executors do not need a local copy."""

    name: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
        require(
            folder,
            f"Name the folder of the tokenizer files, or set {TOKENIZER_DIR_ENV_VAR}.",
        )
        return cls(name, Path(folder, name).read_bytes())

    def vocabulary(self) -> "PieceVocabulary | RankVocabulary":
        """Build the word encoder that matches the file extension."""
        return (RankVocabulary if self.name.endswith(".tiktoken") else PieceVocabulary)(
            self.content
        )


def get_fertility_tokenizer_files(folder: str | None = None) -> list[TokenizerFile]:
    """Load the two tokenizers used to measure fertility: SentencePiece with byte fallback, and byte-level BPE."""
    return [
        TokenizerFile.read(name, folder)
        for name in (PIECE_MODEL_FILE, MULTILINGUAL_RANKS_FILE)
    ]


class PieceVocabulary:
    """A SentencePiece vocabulary. ``is_fallback`` flags the byte-fallback token ids."""

    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_fallback = np.array(
            self._processor.is_byte(list(range(len(self._processor))))
        )

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word, encoded as if preceded by a space."""
        return to_token_id_array(
            self._processor.encode(words, num_threads=1) if words else []
        )


class RankVocabulary:
    """A byte-level BPE vocabulary in tiktoken format. ``is_fallback`` flags tokens with a partial UTF-8 character."""

    def __init__(self, content: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.is_fallback = np.zeros(len(self._lengths), bool)
        for token, rank in ranks.items():
            self._lengths[rank] = len(token)
            self.is_fallback[rank] = token.decode(errors="ignore").encode() != token

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word, encoded as if preceded by a space."""
        text = " ".join(["", *words])
        ids = self._encoding.encode_to_numpy(text, disallowed_special=()).astype(
            np.int32
        )
        word_offsets = np.flatnonzero(
            np.frombuffer(f"{text} ".encode(), np.uint8) == ord(" ")
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._lengths[ids]), word_offsets), ids
        )
