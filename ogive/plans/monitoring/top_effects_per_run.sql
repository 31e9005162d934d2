WITH terms AS (
    FROM (SELECT run_id, generate_subscripts(coefficients, 1) AS place, unnest(coefficients, max_depth := 2)
          FROM model_runs)
    WHERE lower(term) NOT IN ('const', 'intercept')
),
features AS (
    SELECT run_id, generate_subscripts(importances, 1) AS place, unnest(importances, max_depth := 2) FROM model_runs
),
effects AS (
    SELECT run_id, 'coefficient' AS kind, place, term AS name, estimate AS value, abs(estimate) AS strength FROM terms
    UNION ALL SELECT run_id, 'odds_ratio', place, term, odds_ratio, abs(odds_ratio - 1) FROM terms
    UNION ALL SELECT run_id, 'importance', place, feature, importance, abs(importance) FROM features
)
SELECT run_id, kind, row_number() OVER (PARTITION BY run_id, kind ORDER BY strength DESC, place)::INTEGER AS rank,
       name, value
FROM effects
WHERE name IS NOT NULL AND NOT isnan(value)
QUALIFY rank <= 5
