"""Advisory data quality and model readiness checks to run before fitting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row

from ogive.functions.parsing import coerce_number
from ogive.functions.sql import (
    NULL_DOUBLE,
    NULL_STRING,
    columns,
    case_when,
    literal,
    is_in,
    text,
)
from ogive.operators.cleaning import filter_complete_cases
from ogive.operators.variable_types import CATEGORICAL_TYPES, detect_types
from ogive.session import run_concurrently
from ogive.tables import create_small_df
from ogive.tasks import BINARY, CLASSIFICATION_TASKS, COUNT_REGRESSION, REGRESSION
from ogive.validation import require_columns

# Thresholds for flagging a column or a planned model.
HIGH_MISSING_PCT = 40
HIGH_CARDINALITY_THRESHOLD = 20
RARE_CLASS_SHARE = 0.25
MIN_EVENTS_PER_VARIABLE = 10
HIGH_ZERO_SHARE = 0.3

# Substrings of a feature name that suggest target leakage.
LEAKAGE_KEYWORDS = ("target", "outcome", "label", "response", "result")

_MODEL_SCHEMA = (
    "target string, complete_rows bigint, too_few_rows boolean, high_cardinality_features array<string>, "
    "leakage_features array<string>, events_per_variable double, low_events boolean, rare_class boolean, "
    "zero_ratio double, many_zeros boolean, warnings array<string>"
)


@dataclass(frozen=True)
class PlannedModel:
    """Specification of a model to be fitted. ``task`` is a task type such as ``count_regression``."""

    target: str
    features: Sequence[str]
    task: str = REGRESSION
    random_split: bool = True


def data_readiness(
    df: DataFrame, names: Sequence[str], declared_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Return data quality flags for each column.

    If ``declared_types`` is given, only those user-declared types determine which columns count as
    categorical, binary or text. Otherwise, the detected types are used.
    """
    type_sql = "detected_type"
    if declared_types is not None:
        type_sql = case_when(
            (
                (f"variable = {literal(name)}", literal(type_name))
                for name, type_name in declared_types.items()
            ),
            "''",
        )
    return detect_types(df, names).selectExpr(
        "variable",
        "unique_count",
        f"coalesce(missing_pct >= {HIGH_MISSING_PCT}, false) AS high_missing",
        "detected_type = 'constant' AS is_constant",
        "detected_type = 'datetime' AS is_datetime",
        "detected_type = 'id_like' AS id_like",
        f"{is_in(type_sql, (*CATEGORICAL_TYPES, 'text'))} "
        f"AND (unique_count >= {HIGH_CARDINALITY_THRESHOLD} OR 2 * unique_count >= greatest(row_count, 1)) AS high_cardinality",
        f"{is_in(type_sql, (*CATEGORICAL_TYPES, 'binary'))} "
        f"AND unique_count BETWEEN 2 AND {HIGH_CARDINALITY_THRESHOLD} AS possible_grouping",
    )


def model_readiness(
    df: DataFrame,
    plans: Sequence[PlannedModel],
    declared_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per planned model with its sample size, risk flags and warning messages."""
    for plan in plans:
        require_columns(df, plan.features)
    features = list(dict.fromkeys(name for plan in plans for name in plan.features))
    flag_rows, *sample_stats = run_concurrently(
        data_readiness(df, features, declared_types).collect,
        *(partial(_describe_sample, df, plan) for plan in plans),
    )
    flags_by_feature = {row.variable: row for row in flag_rows}
    rows = [
        _assess_readiness(plan, stats, flags_by_feature)
        for plan, stats in zip(plans, sample_stats, strict=True)
    ]
    return create_small_df(df.sparkSession, rows, _MODEL_SCHEMA)


def _describe_sample(df: DataFrame, plan: PlannedModel) -> Row:
    label_sql = (
        text(df, plan.target) if plan.task in CLASSIFICATION_TASKS else NULL_STRING
    )
    count_target_sql = (
        coerce_number(df, plan.target) if plan.task == COUNT_REGRESSION else NULL_DOUBLE
    )
    targets_df = filter_complete_cases(df, [plan.target, *plan.features]).selectExpr(
        f"{label_sql} AS label", f"{count_target_sql} AS y"
    )
    checks = {
        "zeros": "y = 0",
        "negatives": "y < 0",
        "fractions": "y <> rint(y)",
        "rows": "true",
    }
    class_counts_df = targets_df.groupBy("label").agg(
        *columns(
            *(f"count_if({predicate}) AS {name}" for name, predicate in checks.items())
        )
    )
    total_exprs = (f"coalesce(sum({name}), 0) AS {name}" for name in checks)
    return class_counts_df.selectExpr(
        "count(label) AS classes", "min(rows) AS smallest_class", *total_exprs
    ).first()


def _assess_readiness(
    plan: PlannedModel, stats: Row, flags_by_feature: Mapping[str, Row]
) -> dict:
    def get_flagged_features(flag: str) -> list[str]:
        return [name for name in plan.features if flags_by_feature[name][flag]]

    leakage_keywords = (plan.target.lower(), *LEAKAGE_KEYWORDS)
    report = {
        "target": plan.target,
        "complete_rows": stats.rows,
        "too_few_rows": 0 < stats.rows <= len(plan.features),
        "high_cardinality_features": get_flagged_features("high_cardinality"),
        "leakage_features": [
            name
            for name in plan.features
            if any(keyword in name.lower() for keyword in leakage_keywords)
        ],
    }
    if stats.classes:
        report["rare_class"] = stats.smallest_class / stats.rows <= RARE_CLASS_SHARE
    if stats.rows and plan.task == BINARY:
        report["events_per_variable"] = stats.smallest_class / len(plan.features)
        report["low_events"] = report["events_per_variable"] < MIN_EVENTS_PER_VARIABLE
    if stats.rows and plan.task == COUNT_REGRESSION:
        report["zero_ratio"] = stats.zeros / stats.rows
        report["many_zeros"] = report["zero_ratio"] >= HIGH_ZERO_SHARE

    feature_checks = {
        "These predictors look like identifiers": get_flagged_features("id_like"),
        "These predictors have so many levels that their indicators will be sparse": get_flagged_features(
            "high_cardinality"
        ),
        "A random split mixes past and future of these dates": (
            get_flagged_features("is_datetime") if plan.random_split else []
        ),
        "By their names, these predictors may give the target away": report[
            "leakage_features"
        ],
    }
    target_checks = {
        "No row is complete.": not stats.rows,
        "The complete rows do not outnumber the predictors.": report["too_few_rows"],
        "The complete rows hold a single class.": stats.classes == 1,
        "One class is rare, so metrics and estimates may be unstable.": report.get(
            "rare_class"
        ),
        "The smaller class has few rows per predictor.": report.get("low_events"),
        "Some counts are negative.": stats.negatives,
        "Some counts are fractional.": stats.fractions,
        "Many counts are zero, perhaps more than a count model can explain.": report.get(
            "many_zeros"
        ),
    }
    warnings = [
        f"{message}: {', '.join(names)}."
        for message, names in feature_checks.items()
        if names
    ]
    return report | {
        "warnings": warnings
        + [message for message, applies in target_checks.items() if applies]
    }
