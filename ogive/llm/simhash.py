"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar 2002)."""

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from ogive.functions.sql import columns
from ogive.llm.batches import map_texts
from ogive.llm.groups import assign_component_ids
from ogive.llm.hamming import find_hamming_edges
from ogive.llm.rows import row_key, select_documents
from ogive.llm.texts import TextBatch, lengths_to_offsets, offsets_to_parent_indices
from ogive.operators.joins import lookup_join
from ogive.session import checkpoint, checkpoint_with_metrics
from ogive.validation import require


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle length, maximum Hamming distance of a match, hash seed, and maximum fingerprints compared per bucket."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    bucket_rows: int = 4096

    def __post_init__(self):
        require(self.shingle_words >= 1, "A shingle has at least one word.")

    def fingerprints(self, texts: TextBatch) -> np.ndarray:
        """Return the bitwise majority of each text's XXH64 shingle hashes. Ties and texts without words give 0."""
        hashes, offsets = self._shingle_hashes(texts)
        majority = 2 * _bit_counts(hashes, offsets) > np.diff(offsets)[:, None]
        return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()

    def _shingle_hashes(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes and their per-text offsets. A text shorter than a shingle forms one shingle."""
        words = texts.words
        bounds = lengths_to_offsets(words.ends - words.starts + 1)
        is_word_byte = np.ones(bounds[-1], bool)
        is_word_byte[bounds[1:] - 1] = False
        joined_words = np.full(bounds[-1], ord(" "), np.uint8)
        joined_words[is_word_byte] = texts.data[words.inside]
        normalized = joined_words.tobytes().lower()
        hash_fn = xxhash.xxh64_intdigest
        seed = self.seed

        widths = np.minimum(words.per_text, self.shingle_words)
        offsets = lengths_to_offsets(
            np.where(widths > 0, words.per_text - widths + 1, 0)
        )
        text_idx = offsets_to_parent_indices(offsets)
        first_word = np.arange(offsets[-1]) + (words.offsets - offsets)[text_idx]
        starts = memoryview(bounds[first_word])
        ends = memoryview(bounds[first_word + widths[text_idx]] - 1)
        hashes = (
            hash_fn(normalized[start:end], seed)
            for start, end in zip(starts, ends, strict=True)
        )
        return np.fromiter(hashes, "<u8", len(first_word)), offsets


def near_duplicate_groups(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a signed bigint) and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. ASCII letters are lower-cased first. Null,
    empty and blank texts have fingerprint 0 and match like any other text. Fingerprints are deduplicated before the
    search, so any number of copies costs a single vertex. Rows with a null id also match, but never supply the
    ``component_id``, which is null only if every id in the component is null.
    """
    return _cluster_by_fingerprint(docs.select("doc_id", "text"), simhash).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns. If it repeats, keep one copy."""
    clustered = _cluster_by_fingerprint(
        docs.selectExpr("doc_id", f"{row_key('text')} AS row_key", "text"), simhash
    )
    copy_counts = clustered.groupBy("group", "doc_id", "row_key").count()
    first_expr = "min(struct(doc_id IS NULL, doc_id, row_key, count)) AS first"
    representatives = (
        copy_counts.groupBy("group")
        .agg(*columns(first_expr))
        .select("first.row_key", "first.count")
    )
    return select_documents(docs, ["text"], representatives, "count").select(
        "document.*"
    )


def _cluster_by_fingerprint(df: DataFrame, simhash: SimHashConfig) -> DataFrame:
    """Replace the ``text`` column with ``fingerprint``, ``component_id`` and a non-null ``group`` id."""
    passthrough_cols = [name for name in df.columns if name != "text"]
    fingerprinted = checkpoint(
        map_texts(
            df,
            lambda: lambda texts: [simhash.fingerprints(texts)],
            "fingerprint long",
            passthrough_cols,
        )
    )
    vertices, count = checkpoint_with_metrics(
        fingerprinted.groupBy("fingerprint").agg(*columns("min(doc_id) AS id")),
        "count(*)",
    )
    edges = find_hamming_edges(
        vertices, count, simhash.max_distance, simhash.bucket_rows
    )
    return lookup_join(
        fingerprinted,
        assign_component_ids(vertices, "fingerprint", edges),
        ["fingerprint"],
        "inner",
    )


def _bit_counts(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the hashes with each bit set, per text. Sums eight bit positions at once in the byte lanes of a uint64."""
    starts = np.union1d(
        offsets[:-1][np.diff(offsets) > 0], np.arange(0, len(hashes), 255)
    )
    lanes = [
        np.add.reduceat(hashes >> bit & 0x0101010101010101, starts).astype("<u8")
        for bit in range(8)
    ]
    counts = np.stack([lane.view(np.uint8) for lane in lanes], axis=1).reshape(-1, 64)
    prefix_sums = np.vstack(
        [np.zeros(64, np.int64), counts.cumsum(axis=0, dtype=np.int64)]
    )
    return np.diff(prefix_sums[np.searchsorted(starts, offsets)], axis=0)
