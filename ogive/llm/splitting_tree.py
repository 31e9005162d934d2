"""Distribute exact block quotas across shards using a tree of multivariate hypergeometric draws, in pure SQL.

Each node holds an interval of block slots per source. The left child samples its share of the node's blocks without
replacement, and the right child gets the rest. The leaves thus have the same distribution as after a global shuffle of
all blocks, but each node needs only its own counts and hash, so the nodes of a level are computed in parallel.
"""

from pyspark.sql import DataFrame

from ogive.functions.sql import columns

# Maximum number of sources per tree, which bounds the size of a node.
SOURCES_PER_TREE = 256
# Number of levels a task expands before the nodes are repartitioned.
LEVELS_PER_STAGE = 8
# Truncate a draw's support to this many standard deviations; other outcomes are too rare to sample with a double.
SUPPORT_STDDEVS = 12

_INTERVALS_TYPE = "array<struct<source_rank: bigint, first: bigint, count: bigint>>"
_PRIME = 2**61 - 1


def assign_blocks(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to every ``block``, given each source's ``source_rank`` and quota (``blocks``).

    Every block is assigned to exactly one shard, and shard sizes differ by at most one block per tree.
    """
    interval = "named_struct('source_rank', source_rank, 'first', 0L, 'count', blocks)"
    trees = quotas.where("blocks > 0").groupBy(
        *columns(f"source_rank DIV {SOURCES_PER_TREE} AS tree")
    )
    nodes = trees.agg(*columns(f"sort_array(collect_list({interval})) AS intervals"))
    nodes = nodes.selectExpr(
        "tree",
        "intervals.count AS quotas",
        "0L AS low",
        f"{num_shards}L AS high",
        "intervals",
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("tree", "low")

    # Rotate the shards by a per-tree offset, so that remainder blocks do not skew the same shards.
    shard_expr = (
        f"(low + pmod(xxhash64({seed}L, tree), {num_shards})) % {num_shards} AS shard"
    )
    leaves = nodes.repartition("tree", "low").selectExpr(
        shard_expr, "inline(arrays_zip(quotas, intervals)) AS (quota, own)"
    )
    slots = leaves.where("own.count > 0").selectExpr(
        "shard",
        "quota",
        "own.source_rank",
        "explode(sequence(own.first, own.first + own.count - 1)) AS slot",
    )
    # Multiplying by a prime larger than any quota permutes the slots, so distinct slots map to distinct blocks.
    block_expr = f"pmod(CAST(slot AS DECIMAL(18)) * {_PRIME}BD + xxhash64({seed}L, source_rank), quota)"
    return slots.selectExpr("source_rank", f"BIGINT({block_expr}) AS block", "shard")


def hypergeometric_quantile(
    successes: str, population: str, draws: str, quantile: str
) -> str:
    """Build SQL for the inverse CDF at ``quantile``, for ``draws`` from a ``population`` containing ``successes``.

    Consecutive probabilities have a rational ratio, so one pass sums their weights and a second finds the quantile.
    """
    mean = "urn.n * (urn.k / greatest(urn.size, 1))"
    variance = f"{mean} * (1 - urn.k / greatest(urn.size, 1)) * (1 - urn.n / greatest(urn.size, 1))"
    half_width = f"{SUPPORT_STDDEVS} * (sqrt({variance}) + 1)"
    lower_bound = (
        f"greatest(0L, urn.n + urn.k - urn.size, floor({mean} - {half_width}))"
    )
    upper_bound = f"least(urn.n, urn.k, ceil({mean} + {half_width}))"
    next_weight = "walk.weight * (urn.k - x) * (urn.n - x) / (x + 1) / (urn.size - urn.k - urn.n + x + 1)"

    def scan_support(target: str) -> str:
        count_below = f"walk.passed + INT(walk.sum + walk.weight < {target})"
        step = f"named_struct('weight', {next_weight}, 'sum', walk.sum + walk.weight, 'passed', {count_below})"
        return f"aggregate(support, named_struct('weight', 1e-150D, 'sum', 0D, 'passed', 0), (walk, x) -> {step})"

    outcome = _let(
        "goal",
        f"urn.u * {scan_support('0')}.sum",
        f"support[{scan_support('goal')}.passed]",
    )
    params = f"named_struct('k', {successes}, 'size', {population}, 'n', {draws}, 'u', {quantile})"
    return _let(
        "urn",
        params,
        _let("support", f"sequence({lower_bound}, {upper_bound})", outcome),
    )


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node's shard range in half. The multivariate draw is a chain of univariate draws, one per source."""
    uniform = f"shiftrightunsigned(xxhash64({seed}L, low, high, own.source_rank), 11) / {2**53}D"
    draw_expr = hypergeometric_quantile(
        "own.count", "rest.population", "rest.draws", uniform
    )
    next_state = (
        "named_struct('population', rest.population - own.count, 'draws', rest.draws - drawn,"
        " 'counts', array_append(rest.counts, drawn))"
    )
    initial_state = (
        "named_struct('population', total, 'draws', CAST(total AS DECIMAL(18)) * (middle - low) DIV (high - low),"
        " 'counts', CAST(array() AS array<bigint>))"
    )
    chained_draws = f"aggregate(intervals, {initial_state}, (rest, own) -> {_let('drawn', draw_expr, next_state)}).counts"
    counts = _let(
        "total",
        "aggregate(intervals, 0L, (sum, own) -> sum + own.count)",
        chained_draws,
    )

    def child_expr(low: str, high: str, first_slot: str, count: str) -> str:
        intervals = f"zip_with(intervals, counts, (own, drawn) -> struct(own.source_rank, {first_slot}, {count}))"
        return f"named_struct('low', {low}, 'high', {high}, 'intervals', CAST({intervals} AS {_INTERVALS_TYPE}))"

    left = child_expr("low", "middle", "own.first", "drawn")
    right = child_expr("middle", "high", "own.first + drawn", "own.count - drawn")
    children = _let("counts", counts, f"array({left}, {right})")
    with_midpoint = nodes.selectExpr("*", "(low + high) DIV 2 AS middle")
    return with_midpoint.selectExpr("tree", "quotas", f"inline({children})").where(
        "low < high"
    )
