"""Model evaluation metrics for any number of groups, such as runs, splits or folds.

Inputs use the prediction log's column names, and the group columns must not be null. Groups may
be heavily skewed: sums are pre-aggregated, and curves are built from distinct scores.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ogive.functions.sql import count_bounds_below, columns, literal, ratio
from ogive.operators.ordering import add_running_totals
from ogive.session import checkpoint

MIN_PROBABILITY = 2.0**-52
MIN_EXPECTED_COUNT = 1e-12

CONFUSION_COUNTS_SQL = (
    "count_if(predicted_positive AND is_positive) AS tp",
    "count_if(predicted_positive AND NOT is_positive) AS fp",
    "count_if(NOT predicted_positive AND NOT is_positive) AS tn",
    "count_if(NOT predicted_positive AND is_positive) AS fn",
)
BRIER_SCORE_SQL = "avg(pow(probability - INT(is_positive), 2)) AS brier_score"
_ACTUAL_POSITION_SQL = (
    "INT(array_position(class_probabilities.label, actual_class)) - 1"
)
ACTUAL_PROBABILITY_SQL = f"nanvl(get(class_probabilities, {_ACTUAL_POSITION_SQL}).probability, NULL) AS actual_probability"


def compute_regression_metrics(
    df: DataFrame, group_cols: Sequence[str], is_count: str = "false"
) -> DataFrame:
    """Compute RMSE, MAE and R-squared of ``predicted_value`` against ``actual_value``.

    R-squared is null for a constant outcome. Mean Poisson deviance is reported only for groups in which
    every row satisfies ``is_count`` and has a non-negative outcome.
    """
    expected = f"greatest(predicted_value, {literal(MIN_EXPECTED_COUNT)})"
    log_term = f"IF(actual_value > 0, actual_value * ln(actual_value / {expected}), 0)"
    deviance = (
        f"avg(IF({is_count}, 2 * ({log_term} - actual_value + {expected}), NULL))"
    )
    variance = "IF(min(actual_value) < max(actual_value), var_pop(actual_value), NULL)"
    mse = "avg(pow(actual_value - predicted_value, 2))"
    return df.groupBy(*group_cols).agg(
        *columns(
            "count(*) AS row_count",
            f"sqrt({mse}) AS rmse",
            "avg(abs(actual_value - predicted_value)) AS mae",
            f"1 - try_divide({mse}, {variance}) AS r2",
            f"IF(bool_and({is_count} AND actual_value >= 0), {deviance}, NULL) AS mean_deviance",
        )
    )


def compute_binary_metrics(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts (``predicted_positive`` vs. ``is_positive``), derived metrics and the Brier score."""
    return (
        df.groupBy(*group_cols)
        .agg(*columns(*CONFUSION_COUNTS_SQL, BRIER_SCORE_SQL))
        .selectExpr(
            *group_cols,
            "tp",
            "fp",
            "tn",
            "fn",
            f"{ratio('tp + tn', 'tp + fp + tn + fn')} AS accuracy",
            f"{ratio('tp', 'tp + fp')} AS precision",
            f"{ratio('tp', 'tp + fn')} AS recall",
            f"{ratio('2 * tp', '2 * tp + fp + fn')} AS f1",
            "brier_score",
        )
    )


def compute_threshold_curves(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's ROC and precision-recall points at 0, 1 and every distinct ``probability``.

    Rows at or above the ``threshold`` are predicted positive. ``positives`` and ``negatives`` are the class
    counts exactly at the threshold, and ``tp_total`` and ``fp_total`` are those of the whole group.
    """
    stack_sql = "stack(3, probability + 0, INT(is_positive), INT(NOT is_positive), 0D, 0, 0, 1D, 0, 0)"
    counts_df = checkpoint(
        df.selectExpr(*group_cols, f"{stack_sql} AS (threshold, positive, negative)")
        .groupBy(*group_cols, "threshold")
        .agg(*columns("sum(positive) AS positives", "sum(negative) AS negatives"))
    )
    return add_running_totals(
        counts_df,
        ["(0 - threshold)"],
        {"tp": "positives", "fp": "negatives"},
        group_cols,
    ).selectExpr(
        "*",
        f"{ratio('tp', 'tp_total')} AS tpr",
        f"{ratio('fp', 'fp_total')} AS fpr",
        f"{ratio('tp', 'tp + fp', 1.0)} AS precision",
    )


def summarize_curves(curves_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact AUCs and the smallest threshold that maximizes F1 from :func:`compute_threshold_curves` output."""
    previous_precision = ratio("tp - positives", "tp + fp - positives - negatives", 1.0)
    f1 = ratio("2 * tp", "tp + fp + tp_total")
    totals_df = curves_df.groupBy(*group_cols).agg(
        *columns(
            "sum(positives) AS p",
            "sum(negatives) AS n",
            "sum(negatives * (tp - positives / 2)) AS ordered_pairs",
            "sum(positives * precision) AS steps",
            f"sum(IF(threshold < 1, positives * (precision + {previous_precision}) / 2, 0)) AS trapezoids",
            f"min(struct(-{f1} AS loss, threshold)) AS best",
        )
    )
    return totals_df.selectExpr(
        *group_cols,
        "p + n AS row_count",
        "try_divide(ordered_pairs, DOUBLE(p) * n) AS roc_auc",
        "IF(n > 0, try_divide(steps, p), NULL) AS average_precision",
        "try_divide(trapezoids, p) AS pr_auc_trapezoid",
        "best.threshold AS best_threshold",
        "abs(best.loss) AS best_f1",
    )


def aggregate_probability_bins(
    df: DataFrame, group_cols: Sequence[str], num_bins: int = 20
) -> DataFrame:
    """Aggregate rows by class and probability bin, grouping values that fall exactly on a bin edge separately.

    Each output row has the count as ``rows``, the summed probability as ``mass``, and the minimum ``probability``.
    The result can be reused for any bin count that divides ``num_bins``.
    """
    bucket_cols = columns(
        f"{_right_closed_bin_sql(num_bins)} + {_left_closed_bin_sql(num_bins)} AS place"
    )
    aggregates = columns(
        "count(*) AS rows",
        "sum(probability) AS mass",
        "min(probability) AS probability",
    )
    return (
        df.groupBy(*group_cols, "is_positive", *bucket_cols)
        .agg(*aggregates)
        .drop("place")
    )


def compute_calibration(
    binned_df: DataFrame, group_cols: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute mean probability and observed frequency per bin from :func:`aggregate_probability_bins` output.

    Groups with only one class are dropped. Calibration bins are right-closed, while
    ``histogram_count`` uses left-closed bins.
    """
    binned_df = binned_df.selectExpr(
        "*",
        f"{_right_closed_bin_sql(num_bins)} AS up",
        f"{_left_closed_bin_sql(num_bins)} AS down",
        "IF(is_positive, rows, 0) AS positives",
    )

    def bin_sum_sql(value_field: str, bin_field: str, zero: str = "0L") -> str:
        return f"aggregate(cells, {zero}, (so_far, cell) -> so_far + IF(cell.{bin_field} = bin - 1, cell.{value_field}, 0))"

    # A group has only a few pre-aggregated rows per bin, so the collect_list size is bounded.
    return (
        binned_df.groupBy(*group_cols)
        .agg(
            *columns("collect_list(struct(up, down, rows, mass, positives)) AS cells"),
            *columns("sum(positives) / sum(rows) AS rate"),
        )
        .where("rate > 0 AND rate < 1")
        .selectExpr("*", f"explode(sequence(1, {num_bins})) AS bin")
        .selectExpr(
            *group_cols,
            "bin",
            f"(bin - 1) / {num_bins} AS lower",
            f"bin / {num_bins} AS upper",
            f"{bin_sum_sql('rows', 'up')} AS row_count",
            f"try_divide({bin_sum_sql('mass', 'up', '0D')}, {bin_sum_sql('rows', 'up')}) AS mean_probability",
            f"try_divide({bin_sum_sql('positives', 'up')}, {bin_sum_sql('rows', 'up')}) AS observed_frequency",
            f"{bin_sum_sql('rows', 'down')} AS histogram_count",
        )
    )


def probability_histogram(
    binned_df: DataFrame, group_cols: Sequence[str], num_bins: int = 20
) -> DataFrame:
    """Count rows per actual class and non-empty bin (one-based) from :func:`aggregate_probability_bins` output."""
    by_bin = binned_df.groupBy(
        *group_cols,
        "is_positive",
        *columns(f"{_left_closed_bin_sql(num_bins)} + 1 AS bin"),
    )
    return by_bin.agg(*columns("sum(rows) AS row_count")).selectExpr(
        *group_cols,
        "is_positive",
        "bin",
        f"(bin - 1) / {num_bins} AS lower",
        f"bin / {num_bins} AS upper",
        "row_count",
    )


def compute_confusion_matrix(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows and sum the log ``loss`` for each observed pair of ``actual_class`` and ``predicted_class``.

    ``df`` must have the :data:`ACTUAL_PROBABILITY_SQL` column. A pair's loss is null if that is null in any of its rows.
    """
    loss = (
        f"sum(-ln(least(greatest(actual_probability, {literal(MIN_PROBABILITY)}), 1)))"
    )
    return df.groupBy(*group_cols, "actual_class", "predicted_class").agg(
        *columns(
            "count(*) AS row_count",
            f"IF(count(actual_probability) = count(*), {loss}, NULL) AS loss",
        )
    )


def compute_class_metrics(
    confusion_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute support, hits, precision, recall and F1 per ``label`` from :func:`compute_confusion_matrix` output."""
    stack_sql = "stack(2, actual_class, row_count, 0L, predicted_class, 0L, row_count) AS (label, actual, predicted)"
    return (
        confusion_df.selectExpr(
            *group_cols, "actual_class = predicted_class AS is_hit", stack_sql
        )
        .groupBy(*group_cols, "label")
        .agg(
            *columns(
                "sum(actual) AS support",
                "sum(predicted) AS predicted",
                "sum(IF(is_hit, actual, 0)) AS hits",
            )
        )
        .selectExpr(
            *group_cols,
            "label",
            "support",
            "hits",
            f"{ratio('hits', 'predicted')} AS precision",
            f"{ratio('hits', 'support')} AS recall",
            f"{ratio('2 * hits', 'support + predicted')} AS f1",
        )
    )


def confusion_matrix(confusion_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's dense confusion matrix, including zero counts, with per-class metrics on the diagonal."""
    classes_df = compute_class_metrics(confusion_df, group_cols).withColumnRenamed(
        "label", "actual_class"
    )
    class_pairs_df = classes_df.join(
        classes_df.selectExpr(*group_cols, "actual_class AS predicted_class"),
        list(group_cols),
    )
    metric_names = ("support", "precision", "recall", "f1")
    diagonal_exprs = (
        f"IF(actual_class = predicted_class, {name}, NULL) AS {name}"
        for name in metric_names
    )
    return class_pairs_df.join(
        confusion_df, [*group_cols, "actual_class", "predicted_class"], "left"
    ).selectExpr(
        *group_cols,
        "actual_class",
        "predicted_class",
        "coalesce(row_count, 0) AS row_count",
        *diagonal_exprs,
    )


def compute_multiclass_metrics(
    confusion_df: DataFrame,
    group_cols: Sequence[str],
    order: str = "CAST(NULL AS array<string>)",
) -> DataFrame:
    """Compute accuracy, macro and weighted averages, and log loss from :func:`compute_confusion_matrix` output.

    ``order`` is a SQL array of an ordinal group's classes in ascending order. If it covers all the group's labels,
    the group gets ``ordered_mae``, and its macro averages also include listed classes that never occur.
    """
    actual_rank, predicted_rank = (
        f"nullif(array_position({order}, {prefix}_class), 0)"
        for prefix in ("actual", "predicted")
    )
    class_count_sql = f"array_size(array_distinct(array_compact({order})))"
    overall_df = (
        confusion_df.selectExpr(
            "*",
            f"abs({actual_rank} - {predicted_rank}) AS steps",
            f"{class_count_sql} AS listed",
        )
        .groupBy(*group_cols)
        .agg(
            *columns(
                "sum(row_count) AS row_count",
                "IF(count(loss) = count(*), sum(loss) / sum(row_count), NULL) AS log_loss",
                "IF(count(steps) = count(*), sum(steps * row_count) / sum(row_count), NULL) AS ordered_mae",
                "IF(count(steps) = count(*), max(listed), NULL) AS listed",
            )
        )
    )
    sum_exprs = (
        f"sum({name}) AS {name}" for name in ("hits", "precision", "recall", "f1")
    )
    grouped_metrics = compute_class_metrics(confusion_df, group_cols).groupBy(
        *group_cols
    )
    class_totals_df = grouped_metrics.agg(
        *columns("count(*) AS labels", "sum(f1 * support) AS weighted", *sum_exprs)
    )
    return overall_df.join(class_totals_df, list(group_cols)).selectExpr(
        *group_cols,
        "row_count",
        "hits / row_count AS accuracy",
        *(
            f"{name} / coalesce(listed, labels) AS macro_{name}"
            for name in ("precision", "recall", "f1")
        ),
        "weighted / row_count AS weighted_f1",
        "log_loss",
        "ordered_mae",
    )


def _right_closed_bin_sql(num_bins: int) -> str:
    """Return SQL for the zero-based bin of ``probability``, found by comparing with the edges instead of rounding."""
    return count_bounds_below(
        [literal(i / num_bins) for i in range(1, num_bins)], "probability"
    )


def _left_closed_bin_sql(num_bins: int) -> str:
    edges_above = count_bounds_below(
        [literal(-i / num_bins) for i in range(num_bins - 1, 0, -1)],
        "(0 - probability)",
    )
    return f"({num_bins - 1} - {edges_above})"
