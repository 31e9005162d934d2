"""Mix sources to target weights using only DataFrame and SQL functions.

Each source's documents are sorted by hash and drawn in that order, over multiple epochs if needed, until its target word
count is met. The draws are grouped into blocks, a splitting tree distributes each source's blocks across the output
shards, and each shard is shuffled locally. All randomness comes from hashing the seed and the row, so results are
deterministic across reruns and task retries.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ogive.functions.sql import columns, constant, case_when, literal
from ogive.llm.rows import row_key, select_documents
from ogive.llm.splitting_tree import assign_blocks
from ogive.session import (
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
    get_max_task_rows,
)
from ogive.validation import require

# A source of n rows is indexed in about sqrt(n) ranges, or fewer if a range would have less than about this many rows.
MIN_RANGE_ROWS = 256
# Number of salt values for the document-source join when there are too many sources to broadcast.
NUM_SALTS = 64
# Duplicate rows (same id, source and text) are split into parts of this size to avoid skewing a single task.
REPEATS_PER_PART = 1024

_WORD_COUNT_EXPR = (
    r"BIGINT(coalesce(regexp_count(CAST(text AS STRING), r'[^\x20\x09-\x0D]+'), 0))"
)
_CONTENT_COLUMNS = ("source", "text")
# monotonically_increasing_id() stores the row position in this many low bits and the partition id above them.
_POSITION_BITS = 33


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights, word budget and shard layout for a mixture.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a sequence that is cycled over
    the sources in code point order, nulls last. The mixture contains ``budget`` times the corpus word count, with each
    source capped at ``max_epochs`` epochs; any shortfall is redistributed to the other sources by weight. Shards contain
    about ``shard_words`` words and are filled in single-source blocks of ``block_documents`` documents.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    shard_words: int = 1 << 22
    min_shards: int = 16
    block_documents: int = 8
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        require(
            weights and all(0 <= weight < math.inf for weight in weights),
            "Give finite weights of 0 or more.",
        )
        require(0 <= self.budget < math.inf, "The budget must be finite and 0 or more.")
        sizes = (
            self.max_epochs,
            self.shard_words,
            self.min_shards,
            self.block_documents,
        )
        require(min(sizes) >= 1, "Epochs, shards and blocks need a size of 1 or more.")

    @property
    def weight(self) -> str:
        """SQL expression for a source's weight."""
        if isinstance(self.weights, Mapping):
            cases = (
                (f"source <=> {literal(name)}", literal(float(weight)))
                for name, weight in self.weights.items()
            )
            return case_when(cases, "0D")
        return f"{constant(list(self.weights))}[INT(source_rank % {len(self.weights)})]"


def plan_mixture(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``, and ``shards``,
    which lists the output shard of each sampled copy. Documents are never split, and a source deviates from its target by
    at most half a document. Null is treated as a separate source. Null and empty texts have size 0 and are never sampled.
    Duplicate rows are counted once per occurrence.
    """
    doc_sizes, _ = _compute_document_sizes(docs)
    return _build_plan(doc_sizes, mixture).select(
        "doc_id", "source", "size", "source_size", "target", "shards"
    )


def mix_sources(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return the mixture planned by :func:`plan_mixture`, with the schema of ``docs`` and one row per sampled copy.

    Each partition contains whole shards, stored contiguously, with the rows of each shard in shuffled order.
    """
    doc_sizes, max_repeats = _compute_document_sizes(docs)
    grouped_plan = _build_plan(doc_sizes, mixture).groupBy(
        "row_key", "repeats", *columns(f"repeat DIV {REPEATS_PER_PART} AS part")
    )
    assignments = grouped_plan.agg(
        *columns("sort_array(flatten(collect_list(shards))) AS shards")
    )
    sampled = select_documents(
        docs, _CONTENT_COLUMNS, assignments.where("size(shards) > 0"), "repeats"
    )
    if max_repeats > REPEATS_PER_PART:
        sampled = _repartition_parts(sampled)
    sharded = sampled.selectExpr(
        "document", "row_key", "posexplode(shards) AS (copy, shard)"
    ).repartition("shard")
    shuffle_key = F.xxhash64(F.lit(mixture.seed), "row_key", "part", "copy")
    return sharded.sortWithinPartitions("shard", shuffle_key).select("document.*")


def compute_source_targets(
    source_totals: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    """Add ``source_rank`` and a water-filling ``target`` to per-source rows of ``source`` and ``source_size``.

    The sources are never collected to the driver, so this scales to one source per host in a web crawl.
    """
    weighted = _rank_sources(source_totals).selectExpr(
        "*", f"{mixture.weight} AS weight"
    )
    sources = weighted.selectExpr(
        "*", f"IF(weight > 0, {mixture.max_epochs} * source_size, 0) AS cap"
    )
    level = literal(_solve_water_level(sources, mixture.budget))
    return sources.selectExpr(
        *source_totals.columns, "source_rank", f"least(cap, weight * {level}) AS target"
    )


def _rank_sources(source_totals: DataFrame) -> DataFrame:
    """Rank the sorted sources from 0 by adding each partition's starting offset to its local row positions."""
    ordered = source_totals.orderBy(F.asc_nulls_last("source")).selectExpr(
        "*", "monotonically_increasing_id() AS source_rank"
    )
    ordered = checkpoint(ordered)
    partition_id = f"INT(shiftright(source_rank, {_POSITION_BITS}))"
    row_counts = dict(ordered.groupBy(*columns(partition_id)).count().collect())
    offsets = constant(
        [
            0,
            *accumulate(
                row_counts.get(i, 0) for i in range(max(row_counts, default=0))
            ),
        ],
        "array<bigint>",
    )
    return ordered.withColumn(
        "source_rank",
        F.expr(f"{offsets}[{partition_id}] + source_rank % {1 << _POSITION_BITS}"),
    )


def _solve_water_level(sources: DataFrame, budget: float) -> float:
    """Return the words per unit of weight at which the budget is met or every source reaches its cap.

    Each iteration redistributes the budget left by the capped sources across the rest. This is Newton's method, so it
    converges in a few iterations.
    """
    level = 0.0
    while True:
        is_capped = f"cap <= weight * {literal(level)}"
        remaining_budget = f"{literal(float(budget))} * sum(source_size) - sum(IF({is_capped}, cap, 0))"
        (next_level,) = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(IF({is_capped}, 0, weight)))"
        ).first()
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _compute_document_sizes(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return one metadata row per document, and the maximum ``repeats``. ``repeat`` indexes a row among its duplicates."""
    doc_sizes = docs.selectExpr(
        "doc_id",
        "STRING(source) AS source",
        f"{_WORD_COUNT_EXPR} AS size",
        f"{row_key(*_CONTENT_COLUMNS)} AS row_key",
    )
    repeat_counts = doc_sizes.groupBy(*doc_sizes.columns).agg(
        *columns("count(*) AS repeats")
    )
    repeat_counts, max_repeats = checkpoint_with_metrics(
        repeat_counts, "coalesce(max(repeats), 0)"
    )
    parts = repeat_counts.selectExpr(
        "*", f"explode(sequence(0L, repeats - 1, {REPEATS_PER_PART}L)) AS part"
    )
    if max_repeats > REPEATS_PER_PART:
        parts = _repartition_parts(parts)
    repeat_expr = f"explode(sequence(part, least(part + {REPEATS_PER_PART}, repeats) - 1)) AS repeat"
    return parts.selectExpr(*repeat_counts.columns, repeat_expr), max_repeats


def _repartition_parts(parts: DataFrame) -> DataFrame:
    """Repartition parts before they are exploded. They still look small to Spark, so the partition count is explicit."""
    return parts.repartition(
        get_shuffle_partitions(parts.sparkSession), "row_key", "part"
    )


def _build_plan(doc_sizes: DataFrame, mixture: MixtureConfig) -> DataFrame:
    source_totals = doc_sizes.groupBy("source").agg(
        *columns("sum(size) AS source_size", "count(*) AS source_rows")
    )
    sources, num_sources, target_words = checkpoint_with_metrics(
        compute_source_targets(source_totals, mixture),
        "count(*)",
        "coalesce(sum(target), 0)",
    )
    with_draws = checkpoint(
        _assign_draw_indices(
            _join_sources(doc_sizes, sources, num_sources), mixture.seed
        )
    )

    blocks_expr = f"ceil(sum(size(draws)) / {mixture.block_documents}) AS blocks"
    num_shards = max(mixture.min_shards, math.ceil(target_words / mixture.shard_words))
    block_shards = assign_blocks(
        with_draws.groupBy("source_rank").agg(*columns(blocks_expr)),
        num_shards,
        mixture.seed,
    )
    key_cols = [name for name in with_draws.columns if name != "draws"]
    draws = with_draws.selectExpr(*key_cols, "explode(draws) AS draw").selectExpr(
        "*", f"draw DIV {mixture.block_documents} AS block"
    )
    sampled = draws.join(block_shards.hint("merge"), ["source_rank", "block"]).groupBy(
        *key_cols
    )
    unsampled = with_draws.where("size(draws) = 0").selectExpr(*key_cols, "draws")
    return sampled.agg(*columns("sort_array(collect_list(shard)) AS shards")).union(
        unsampled
    )


def _join_sources(df: DataFrame, sources: DataFrame, num_sources: int) -> DataFrame:
    sources = sources.withColumnRenamed("source", "name")
    if num_sources <= get_max_task_rows(df.sparkSession):
        return df.join(F.broadcast(sources), F.expr("source <=> name")).drop("name")
    salted = sources.selectExpr("*", f"explode(sequence(0L, {NUM_SALTS - 1}L)) AS salt")
    join_condition = F.expr(
        f"source <=> name AND pmod(xxhash64(row_key, repeat), {NUM_SALTS}) = salt"
    )
    return df.join(salted, join_condition).drop("name", "salt")


def _assign_draw_indices(df: DataFrame, seed: int) -> DataFrame:
    """Add ``draws``, each row's indices in its source's sampling sequence, which is numbered contiguously from 0.

    The hash order is split into ranges, so a source of ``n`` rows needs window partitions of only about ``sqrt(n)`` rows.
    """
    num_ranges = f"ceil(least(sqrt(source_rows), source_rows / {MIN_RANGE_ROWS}))"
    df = df.selectExpr(
        "*",
        f"xxhash64({seed}L, row_key, repeat) AS lot",
        f"pmod(xxhash64(row_key, repeat, {seed}L), {num_ranges}) AS range",
        "floor(target / greatest(source_size, 1)) AS epochs",
    )
    window_spec = "PARTITION BY source_rank ORDER BY range"
    range_offsets = df.groupBy("source_rank", "range").agg(
        *columns("sum(size) AS words", "count_if(size > 0) AS texts")
    )
    range_offsets = range_offsets.selectExpr(
        "source_rank",
        "range",
        f"sum(words) OVER ({window_spec}) - words AS words_before",
        f"sum(texts) OVER ({window_spec}) - texts AS texts_before",
        "sum(texts) OVER (PARTITION BY source_rank) AS texts",
    )

    def running_sum(expr: str, order_by: str = "place") -> str:
        return f"sum({expr}) OVER (PARTITION BY source_rank, range ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"

    # The final, partial epoch takes the rows that fit within the target. The remaining gap is smaller than the next
    # document, which may be huge, so it is filled with the smallest remaining rows in that range.
    gap = "wanted - sum(IF(fits, size, 0)) OVER (PARTITION BY source_rank, range)"
    fills_gap = f"{running_sum('IF(fits, 0, size)', 'size, place')} - size / 2 < {gap}"
    full_epoch_draws = "transform(array_repeat(0, IF(size > 0, INT(epochs), 0)), (_, epoch) -> epoch * texts + position)"
    return (
        df.join(range_offsets, ["source_rank", "range"])
        .selectExpr(
            "*",
            "target - epochs * source_size - words_before AS wanted",
            "row_number() OVER (PARTITION BY source_rank, range ORDER BY lot, row_key, repeat) AS place",
        )
        .selectExpr(
            "*",
            f"{running_sum('size')} <= wanted AS fits",
            f"texts_before + {running_sum('INT(size > 0)')} - 1 AS position",
        )
        .selectExpr("*", f"size > 0 AND (fits OR {fills_gap}) AS again")
        .selectExpr(
            "*",
            f"epochs * texts + texts_before + {running_sum('INT(again)')} - 1 AS last_draw",
        )
        .selectExpr(
            *(
                "doc_id",
                "source",
                "size",
                "row_key",
                "repeat",
                "repeats",
                "source_size",
                "target",
                "source_rank",
            ),
            f"concat({full_epoch_draws}, array_repeat(last_draw, INT(again))) AS draws",
        )
    )
