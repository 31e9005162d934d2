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
counted AS (SELECT * FROM entries WHERE scale IS NULL),
wanted (metric, part, names) AS (VALUES
    ('train_rmse', 'train', ['rmse', 'RMSE', 'train_rmse']),
    ('test_rmse', 'test', ['rmse', 'RMSE', 'test_rmse']),
    ('train_mae', 'train', ['mae', 'MAE', 'train_mae']),
    ('test_mae', 'test', ['mae', 'MAE', 'test_mae']),
    ('train_mean_deviance', 'train', ['mean_deviance']),
    ('test_mean_deviance', 'test', ['mean_deviance']),
    ('aic', 'summary', ['AIC']),
    ('bic', 'summary', ['BIC']),
    ('variance_mean_ratio', 'summary', ['variance / mean']),
    ('pearson_per_df', 'summary', ['Pearson chi-square / df']),
    ('zero_proportion', 'summary', ['zero proportion']),
    ('alpha', 'summary', ['alpha'])
),
found AS (
    SELECT run_id, metric, nullif(first(value ORDER BY list_position(names, name), place), 'NaN') AS value
    FROM counted JOIN wanted USING (part)
    WHERE list_contains(names, name)
    GROUP BY run_id, metric
),
by_run AS (SELECT run_id, map(list(metric), list(value)) AS m FROM found GROUP BY run_id)
SELECT run_id, model_name, target,
       m['train_rmse'] AS train_rmse, m['test_rmse'] AS test_rmse, m['train_mae'] AS train_mae,
       m['test_mae'] AS test_mae, m['train_mean_deviance'] AS train_mean_deviance,
       m['test_mean_deviance'] AS test_mean_deviance, m['aic'] AS aic, m['bic'] AS bic,
       m['variance_mean_ratio'] AS variance_mean_ratio, m['pearson_per_df'] AS pearson_per_df,
       m['zero_proportion'] AS zero_proportion, m['alpha'] AS alpha
FROM model_runs LEFT JOIN by_run USING (run_id)
WHERE task_type = 'count_regression'
