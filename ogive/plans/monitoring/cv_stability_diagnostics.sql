WITH entries AS (
    SELECT run_id, generate_subscripts(test_metrics, 1) AS place, unnest(test_metrics, max_depth := 2) FROM model_runs
),
counted AS (
    SELECT *, regexp_extract(name, '^(cv_(rmse|mae|r2|accuracy|precision|recall|f1|roc_auc))_(mean|std)$', 1) AS metric
    FROM entries
    QUALIFY scale IS NOT DISTINCT FROM max(scale) FILTER (scale = 'transformed_scale') OVER (PARTITION BY run_id)
),
folds AS (
    SELECT run_id, metric, first(value ORDER BY place) FILTER (name LIKE '%mean') AS mean,
           first(value ORDER BY place) FILTER (name LIKE '%std') AS std
    FROM counted WHERE metric <> '' GROUP BY ALL
)
SELECT run_id, metric, nullif(abs(std / nullif(mean, 0)), 'NaN') AS relative_std,
       CASE WHEN relative_std IS NULL THEN 'not_available' WHEN relative_std > 0.25 THEN 'warning'
            ELSE 'ok' END AS risk_level
FROM folds
