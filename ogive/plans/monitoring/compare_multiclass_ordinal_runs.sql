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
    ('train_accuracy', 'train', ['train_accuracy', 'accuracy']),
    ('test_accuracy', 'test', ['test_accuracy', 'accuracy']),
    ('train_macro_precision', 'train', ['train_macro_precision', 'macro_precision']),
    ('test_macro_precision', 'test', ['test_macro_precision', 'macro_precision']),
    ('train_macro_recall', 'train', ['train_macro_recall', 'macro_recall']),
    ('test_macro_recall', 'test', ['test_macro_recall', 'macro_recall']),
    ('train_macro_f1', 'train', ['train_macro_f1', 'macro_f1']),
    ('test_macro_f1', 'test', ['test_macro_f1', 'macro_f1']),
    ('train_weighted_f1', 'train', ['train_weighted_f1', 'weighted_f1']),
    ('test_weighted_f1', 'test', ['test_weighted_f1', 'weighted_f1']),
    ('train_log_loss', 'train', ['train_log_loss', 'log_loss']),
    ('test_log_loss', 'test', ['test_log_loss', 'log_loss']),
    ('train_ordered_mae', 'train', ['train_ordered_mae', 'ordered_mae']),
    ('test_ordered_mae', 'test', ['test_ordered_mae', 'ordered_mae']),
    ('aic', 'summary', ['AIC']),
    ('bic', 'summary', ['BIC'])
),
found AS (
    SELECT run_id, metric, nullif(first(value ORDER BY (name = metric) = is_ordinal, place), 'NaN') AS value
    FROM counted JOIN wanted USING (part)
    JOIN (SELECT run_id, task_type = 'ordinal_classification' AS is_ordinal FROM model_runs) USING (run_id)
    WHERE list_contains(names, name)
    GROUP BY run_id, metric
),
by_run AS (SELECT run_id, map(list(metric), list(value)) AS m FROM found GROUP BY run_id)
SELECT run_id, task_type, model_name, target,
       coalesce(list_aggregate(preprocessing.classes, 'string_agg', ', '), '') AS classes,
       preprocessing.reference_class AS reference_class,
       m['train_accuracy'] AS train_accuracy, m['test_accuracy'] AS test_accuracy,
       m['train_macro_precision'] AS train_macro_precision, m['test_macro_precision'] AS test_macro_precision,
       m['train_macro_recall'] AS train_macro_recall, m['test_macro_recall'] AS test_macro_recall,
       m['train_macro_f1'] AS train_macro_f1, m['test_macro_f1'] AS test_macro_f1,
       m['train_weighted_f1'] AS train_weighted_f1, m['test_weighted_f1'] AS test_weighted_f1,
       m['train_log_loss'] AS train_log_loss, m['test_log_loss'] AS test_log_loss,
       m['train_ordered_mae'] AS train_ordered_mae, m['test_ordered_mae'] AS test_ordered_mae, m['aic'] AS aic,
       m['bic'] AS bic
FROM model_runs LEFT JOIN by_run USING (run_id)
WHERE task_type IN ('multiclass_classification', 'ordinal_classification')
