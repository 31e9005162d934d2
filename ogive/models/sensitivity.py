"""Sensitivity analysis of a linear regression to influential observations."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ogive.functions.sql import array, literal, quoted
from ogive.models.design import Design
from ogive.models.diagnostics import InfluenceThreshold, compute_influence
from ogive.models.least_squares import mean_squared_error, fit_ols
from ogive.models.statistical import INTERCEPT, fit_statistical
from ogive.models.target import Target
from ogive.operators.batches import Moments
from ogive.operators.sampling import Samples
from ogive.session import cached
from ogive.tables import create_small_df
from ogive.validation import require


@dataclass(frozen=True)
class SensitivityResult:
    """Results of a sensitivity analysis.

    ``estimates`` compares the fits with and without the flagged rows, per rule and term.
    ``flagged_rows`` contains each flagged row once for every ``rule`` that flagged it.
    """

    estimates: DataFrame
    flagged_rows: DataFrame


def run_sensitivity_analysis(
    df: DataFrame,
    target: Target,
    features: Sequence[str],
    rules: Mapping[str, InfluenceThreshold],
) -> SensitivityResult:
    """Fit OLS on the complete cases whose ``split`` is train, then refit without the rows flagged by each rule.

    The moments of every reduced sample and of the test split are computed in one pass. All refits and
    test errors are derived from those moments.
    """
    require(rules, "Choose at least one rule.")
    flags = {f"_flag{i}": threshold for i, threshold in enumerate(rules.values())}
    is_train = "split = 'train'"
    with cached(
        df.select("split", *map(quoted, (target.name, *features)))
    ) as projected_df:
        train_df = projected_df.where(is_train)
        model = fit_statistical(train_df, target, features, "ols").model
        train_count = train_df.count()
        samples = Samples.where(
            [
                f"NOT {is_train}",
                is_train,
                *(f"{is_train} AND NOT {flag}" for flag in flags),
            ]
        )
        design = Design(
            compute_influence(projected_df, model, flags, train_count),
            target.label,
            [model.encoder] * samples.count,
            samples,
        )
        test_moments, train_moments, *reduced_moments = design.moments()

    def refit(moments: Moments) -> tuple[np.ndarray, float]:
        coefficients = fit_ols(moments).coefficients
        return coefficients, math.sqrt(mean_squared_error(test_moments, coefficients))

    terms, (baseline_coefs, baseline_rmse), records = (
        [INTERCEPT, *model.encoder.terms],
        refit(train_moments),
        [],
    )
    for (name, threshold), moments in zip(rules.items(), reduced_moments, strict=True):
        (refit_coefs, refit_rmse), rule_stats = refit(moments), (
            threshold.cutoff(len(terms), train_count),
            train_count - round(moments.count),
        )
        records += [
            (name, term, *rule_stats, *estimates, baseline_rmse, refit_rmse)
            for term, *estimates in zip(terms, baseline_coefs, refit_coefs, strict=True)
        ]
    schema = """
        rule string, term string, cutoff double, flagged_rows bigint,
        estimate double, estimate_without double, test_rmse double, test_rmse_without double
    """
    matched_rules_sql = array(
        f"IF({flag}, {literal(name)}, NULL)"
        for flag, name in zip(flags, rules, strict=True)
    )
    influence_df = compute_influence(df.where(is_train), model, flags, train_count)
    flagged_df = influence_df.selectExpr(
        f"explode(array_compact({matched_rules_sql})) AS rule",
        *map(quoted, df.drop("split").columns),
    )
    return SensitivityResult(
        create_small_df(df.sparkSession, records, schema), flagged_df
    )
