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
    ('train_rmse', 'train', ['train_rmse', 'RMSE', 'rmse']),
    ('test_rmse', 'test', ['test_rmse', 'RMSE', 'rmse']),
    ('train_r2', 'train', ['train_r2', 'R-squared', 'r2']),
    ('test_r2', 'test', ['test_r2', 'R-squared', 'r2']),
    ('train_accuracy', 'train', ['train_accuracy', 'accuracy']),
    ('test_accuracy', 'test', ['test_accuracy', 'accuracy']),
    ('train_f1', 'train', ['train_f1', 'f1', 'F1']),
    ('test_f1', 'test', ['test_f1', 'f1', 'F1']),
    ('train_roc_auc', 'train', ['train_roc_auc', 'roc_auc', 'ROC AUC']),
    ('test_roc_auc', 'test', ['test_roc_auc', 'roc_auc', 'ROC AUC'])
),
found AS (
    SELECT run_id, metric, nullif(first(value ORDER BY list_position(names, name), place), 'NaN') AS value
    FROM counted JOIN wanted USING (part)
    WHERE list_contains(names, name)
    GROUP BY run_id, metric
),
by_run AS (SELECT run_id, map(list(metric), list(value)) AS m FROM found GROUP BY run_id),
checks AS (
    SELECT run_id, unnest(CASE
        WHEN task_type IN ('regression', 'count_regression') THEN [
            {'metric': 'rmse_ratio', 'value': m['test_rmse'] / nullif(m['train_rmse'], 0), 'mild': 1.25, 'strong': 1.5},
            {'metric': 'r2_gap', 'value': m['train_r2'] - m['test_r2'], 'mild': 0.1, 'strong': 0.2}
        ]
        WHEN task_type IN ('binary_classification', 'multiclass_classification', 'ordinal_classification') THEN [
            {'metric': 'accuracy_gap', 'value': m['train_accuracy'] - m['test_accuracy'], 'mild': 0.1, 'strong': NULL},
            {'metric': 'f1_gap', 'value': m['train_f1'] - m['test_f1'], 'mild': 0.05, 'strong': 0.1},
            {'metric': 'auc_gap', 'value': m['train_roc_auc'] - m['test_roc_auc'], 'mild': 0.05, 'strong': 0.1}
        ] END, max_depth := 2)
    FROM model_runs LEFT JOIN by_run USING (run_id)
)
SELECT run_id, metric, value,
       CASE WHEN value IS NULL THEN 'not_available' WHEN value > strong THEN 'strong_warning'
            WHEN value > mild THEN 'warning' ELSE 'ok' END AS risk_level
FROM checks
