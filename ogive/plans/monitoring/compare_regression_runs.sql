WITH entries AS (
    SELECT run_id, 'train' AS part, generate_subscripts(train_metrics, 1) AS place,
           unnest(train_metrics, max_depth := 2)
    FROM model_runs
    UNION ALL BY NAME
    SELECT run_id, 'test' AS part, generate_subscripts(test_metrics, 1) AS place, unnest(test_metrics, max_depth := 2)
    FROM model_runs
    UNION ALL BY NAME
    SELECT run_id, 'summary' AS part, generate_subscripts(statistical_summary, 1) AS place,
           unnest(statistical_summary, max_depth := 2)
    FROM model_runs
),
counted AS (
    SELECT * FROM entries
    QUALIFY scale IS NOT DISTINCT FROM max(scale) FILTER (scale = 'transformed_scale') OVER (PARTITION BY run_id, part)
),
wanted (metric, part, names) AS (VALUES
    ('train_rmse', 'train', ['train_rmse', 'RMSE']),
    ('test_rmse', 'test', ['test_rmse', 'RMSE']),
    ('train_mae', 'train', ['train_mae', 'MAE']),
    ('test_mae', 'test', ['test_mae', 'MAE']),
    ('train_r2', 'train', ['train_r2', 'R-squared']),
    ('test_r2', 'test', ['test_r2', 'R-squared']),
    ('cv_rmse_mean', 'test', ['cv_rmse_mean']),
    ('cv_rmse_std', 'test', ['cv_rmse_std']),
    ('cv_mae_mean', 'test', ['cv_mae_mean']),
    ('cv_mae_std', 'test', ['cv_mae_std']),
    ('cv_r2_mean', 'test', ['cv_r2_mean']),
    ('cv_r2_std', 'test', ['cv_r2_std']),
    ('aic', 'summary', ['AIC']),
    ('bic', 'summary', ['BIC']),
    ('adjusted_r_squared', 'summary', ['Adjusted R-squared'])
),
found AS (
    SELECT run_id, metric, nullif(first(value ORDER BY list_position(names, name), place), 'NaN') AS value
    FROM counted JOIN wanted USING (part)
    WHERE list_contains(names, name)
    GROUP BY run_id, metric
),
by_run AS (SELECT run_id, map(list(metric), list(value)) AS m FROM found GROUP BY run_id)
SELECT run_id, model_name, model_family, target,
       m['train_rmse'] AS train_rmse, m['test_rmse'] AS test_rmse, m['train_mae'] AS train_mae,
       m['test_mae'] AS test_mae, m['train_r2'] AS train_r2, m['test_r2'] AS test_r2,
       m['cv_rmse_mean'] AS cv_rmse_mean, m['cv_rmse_std'] AS cv_rmse_std, m['cv_mae_mean'] AS cv_mae_mean,
       m['cv_mae_std'] AS cv_mae_std, m['cv_r2_mean'] AS cv_r2_mean, m['cv_r2_std'] AS cv_r2_std, m['aic'] AS aic,
       m['bic'] AS bic, m['adjusted_r_squared'] AS adjusted_r_squared, tuning.search_type AS tuning_method,
       tuning.best_cv_score AS best_cv_score
FROM model_runs LEFT JOIN by_run USING (run_id)
WHERE task_type = 'regression'
