"""K-nearest neighbours (KNN) regression and classification."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ogive.functions.sql import array, quoted
from ogive.operators.box_tree import SearchParams
from ogive.operators.encoding import Encoder
from ogive.operators.neighbours import limit_duplicate_points, add_nearest_neighbours
from ogive.session import checkpoint
from ogive.sources.files import Folder
from ogive.tables import ROW_ID


def build_training_points(
    df: DataFrame, encoder: Encoder, neighbours: int, outcome_exprs: list[str], key: str
) -> DataFrame:
    """Encode rows as points with the given outcome columns, dropping duplicates that can never be in the top k."""
    points_df = df.selectExpr(
        f"BIGINT({key}) AS id", f"{encoder.point} AS point", *outcome_exprs
    )
    return checkpoint(limit_duplicate_points(points_df, neighbours).drop("copy"))


def predict_value_and_class(
    train_df: DataFrame,
    query_df: DataFrame,
    encoder: Encoder,
    value_col: str,
    label_col: str,
    neighbours: int,
    key: str = ROW_ID,
) -> DataFrame:
    """Predict each query's mean ``value_col`` and most frequent ``label_col``, with its vote share, in one KNN search.

    Ties between labels are broken by code point order. The label column may have any cardinality.
    """
    outcome_exprs = [
        f"DOUBLE({quoted(value_col)}) AS value",
        f"STRING({quoted(label_col)}) AS class",
    ]
    points_df = build_training_points(
        train_df, encoder, neighbours, outcome_exprs, quoted(key)
    )
    neighbours_df = add_nearest_neighbours(
        query_df.selectExpr(quoted(key), f"{encoder.point} AS point"),
        points_df,
        SearchParams(neighbours),
    )
    votes_sql = "transform(neighbours.class, c -> struct(size(array_remove(neighbours.class, c)) AS against, c AS class))"
    return neighbours_df.selectExpr(
        "*", f"array_min({votes_sql}) AS winner", "size(neighbours) AS k"
    ).selectExpr(
        quoted(key),
        "try_divide(aggregate(neighbours.value, 0D, (total, v) -> total + v), k) AS predicted_value",
        "winner.class AS predicted_class",
        "try_divide(k - winner.against, k) AS vote_share",
    )


@dataclass(frozen=True)
class NearestPredictor:
    """Predicts the mean outcome or class probabilities from the nearest training points in ``stored``.

    Predictors with the same ``stored`` DataFrame and ``searched`` neighbour count share one KNN search.
    """

    stored: DataFrame
    searched: int
    neighbours: int
    weights: str
    class_count: int

    def helpers(self, encoder: Encoder) -> dict[str, Callable[[DataFrame], DataFrame]]:
        """Return the transform that adds each row's nearest neighbours, keyed by its output column name."""

        def add_neighbours_column(df: DataFrame) -> DataFrame:
            query_df = df.selectExpr("struct(*) AS row", f"{encoder.point} AS point")
            neighbours_df = add_nearest_neighbours(
                query_df, self.stored, SearchParams(self.searched)
            )
            return neighbours_df.selectExpr("row.*", f"neighbours AS {self._found}")

        return {self._found: add_neighbours_column}

    def estimate(self, encoder: Encoder) -> str:
        """Return SQL for the weighted mean outcome or class probabilities.

        With distance weighting, a row that has exact matches ignores all of its other neighbours.
        """
        nearest_sql = f"slice({self._found}, 1, {self.neighbours})"
        weight_sql = "1D"
        if self.weights == "distance":
            weight_sql = f"IF({self._found}[0].distance = 0, DOUBLE(_n.distance = 0), 1 / _n.distance)"

        def weighted_mean_sql(value_sql: str) -> str:
            sum_exprs = (
                f"aggregate({nearest_sql}, 0D, (_sum, _n) -> _sum + {weight_sql} * {factor})"
                for factor in (value_sql, "1")
            )
            return " / ".join(sum_exprs)

        if self.class_count > 2:
            return array(
                weighted_mean_sql(f"INT(_n.outcome = {i})")
                for i in range(self.class_count)
            )
        return weighted_mean_sql("_n.outcome")

    def save(self, folder: Folder) -> dict:
        """Write the training points to Parquet and return the predictor's metadata."""
        self.stored.write.parquet((folder / "points").path)
        return {
            "neighbours": self.neighbours,
            "weights": self.weights,
            "class_count": self.class_count,
        }

    @classmethod
    def load(cls, folder: Folder, metadata: dict) -> "NearestPredictor":
        """Load a predictor written by :meth:`save`."""
        return cls(
            folder.spark.read.parquet((folder / "points").path),
            metadata["neighbours"],
            **metadata,
        )

    @property
    def _found(self) -> str:
        return f"_neighbours_{id(self.stored)}_{self.searched}"
