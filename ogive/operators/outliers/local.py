"""Local outlier factor (Breunig, Kriegel, Ng and Sander 2000), computed with joins on a nearest-neighbour table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ogive.functions.sql import columns, literal, quoted
from ogive.operators.box_tree import SearchParams
from ogive.operators.encoding import build_feature_array_sql
from ogive.operators.joins import lookup_join
from ogive.operators.neighbours import limit_duplicate_points, add_nearest_neighbours
from ogive.operators.outliers.detection import OutlierDetection, validate_contamination
from ogive.operators.quantiles import FENCE_TOLERANCE, summarize
from ogive.session import checkpoint
from ogive.tables import ROW_ID
from ogive.validation import require

# Keeps the local reachability density finite when all of a row's neighbours are its duplicates.
MIN_REACHABILITY_DISTANCE = 1e-10


def local_outlier_factor(
    df: DataFrame,
    features: Sequence[str],
    neighbours: int = 20,
    flagged_share: float = 0.1,
    slack: float = 0.0,
    scale: bool = True,
    key: str = ROW_ID,
    cell_rows: int = SearchParams.cell_rows,
) -> OutlierDetection:
    """Score each row by the ratio of its neighbours' mean density to its own, and flag the top ``flagged_share``.

    Scores are exact unless ``slack`` is set, which speeds up high-dimensional searches by accepting
    approximate neighbours up to ``1 + slack`` times as far as the true ones. Approximate scores depend on the data
    and on ``cell_rows``, but not on the cluster or its configuration.
    """
    require(neighbours >= 1, "Use at least one neighbour.")
    validate_contamination(flagged_share)
    features_sql, row_count = build_feature_array_sql(df, features, scale)
    require(row_count >= 3, "The local outlier factor needs at least three rows.")

    # Duplicate points share a score, and only the first few can be selected as neighbours. Excluding the
    # rest until the final join bounds how often any row is a neighbour, which avoids skewed join keys.
    features_df = df.selectExpr(
        f"BIGINT({quoted(key)}) AS id", f"{features_sql} AS point"
    )
    points_df = checkpoint(
        limit_duplicate_points(features_df, neighbours + 1).selectExpr(
            "*", "id AS label"
        )
    )
    neighbours_df = checkpoint(
        add_nearest_neighbours(
            points_df,
            points_df.drop("copy"),
            SearchParams(neighbours, slack=slack, cell_rows=cell_rows),
        )
    )

    keyed_df = df.selectExpr("*", f"{features_sql} AS _point")
    scored_df = checkpoint(
        lookup_join(keyed_df, _compute_lof_scores(neighbours_df), ["_point"]).drop(
            "_point"
        )
    )
    (threshold,) = summarize(scored_df, ["_score"], [1 - flagged_share])[0].quantiles
    parameters = {
        "neighbours": neighbours,
        "flagged_share": flagged_share,
        "slack": slack,
    }
    is_outlier_sql = f"_score > {literal(threshold + FENCE_TOLERANCE)}"
    limits = [("outlier_score", None, threshold)]
    return OutlierDetection(
        "local_outlier_factor",
        df,
        features,
        parameters,
        scored_df,
        "_score",
        is_outlier_sql,
        limits,
    )


def _compute_lof_scores(neighbours_df: DataFrame) -> DataFrame:
    k_distances_df = neighbours_df.selectExpr(
        "id", "element_at(neighbours, -1).distance AS radius"
    )
    densities_df = (
        neighbours_df.selectExpr("id AS own", "inline(neighbours)")
        .join(k_distances_df, "id")
        .groupBy("own")
        .agg(
            *columns(
                f"1 / (avg(greatest(distance, radius)) + {literal(MIN_REACHABILITY_DISTANCE)})"
            )
        )
        .toDF("id", "density")
    )
    distinct_df = neighbours_df.where("copy = 1")
    scores_df = (
        distinct_df.selectExpr(
            "id AS own", "explode(array_append(neighbours.id, id)) AS id"
        )
        .join(densities_df, "id")
        .groupBy("own")
        .agg(
            *columns(
                "avg(density) FILTER (WHERE id <> own) / max(density) FILTER (WHERE id = own) AS _score"
            )
        )
    )
    return (
        distinct_df.selectExpr("id AS own", "point AS _point")
        .join(scores_df, "own")
        .drop("own")
    )
