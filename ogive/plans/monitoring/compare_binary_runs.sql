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
    ('train_precision', 'train', ['train_precision', 'precision']),
    ('test_precision', 'test', ['test_precision', 'precision']),
    ('train_recall', 'train', ['train_recall', 'recall']),
    ('test_recall', 'test', ['test_recall', 'recall']),
    ('train_f1', 'train', ['train_f1', 'F1']),
    ('test_f1', 'test', ['test_f1', 'F1']),
    ('train_roc_auc', 'train', ['train_roc_auc', 'ROC AUC']),
    ('test_roc_auc', 'test', ['test_roc_auc', 'ROC AUC']),
    ('train_pr_auc', 'train', ['train_pr_auc', 'PR AUC']),
    ('test_pr_auc', 'test', ['test_pr_auc', 'PR AUC']),
    ('cv_accuracy_mean', 'test', ['cv_accuracy_mean']),
    ('cv_accuracy_std', 'test', ['cv_accuracy_std']),
    ('cv_precision_mean', 'test', ['cv_precision_mean']),
    ('cv_precision_std', 'test', ['cv_precision_std']),
    ('cv_recall_mean', 'test', ['cv_recall_mean']),
    ('cv_recall_std', 'test', ['cv_recall_std']),
    ('cv_f1_mean', 'test', ['cv_f1_mean']),
    ('cv_f1_std', 'test', ['cv_f1_std']),
    ('cv_roc_auc_mean', 'test', ['cv_roc_auc_mean']),
    ('cv_roc_auc_std', 'test', ['cv_roc_auc_std']),
    ('aic', 'summary', ['AIC']),
    ('bic', 'summary', ['BIC']),
    ('pseudo_r_squared', 'summary', ['Pseudo R-squared'])
),
found AS (
    SELECT run_id, metric, nullif(first(value ORDER BY list_position(names, name), place), 'NaN') AS value
    FROM counted JOIN wanted USING (part)
    WHERE list_contains(names, name)
    GROUP BY run_id, metric
),
by_run AS (SELECT run_id, map(list(metric), list(value)) AS m FROM found GROUP BY run_id)
SELECT run_id, model_name, model_family, target, preprocessing.positive_class AS positive_class,
       m['train_accuracy'] AS train_accuracy, m['test_accuracy'] AS test_accuracy,
       m['train_precision'] AS train_precision, m['test_precision'] AS test_precision,
       m['train_recall'] AS train_recall, m['test_recall'] AS test_recall, m['train_f1'] AS train_f1,
       m['test_f1'] AS test_f1, m['train_roc_auc'] AS train_roc_auc, m['test_roc_auc'] AS test_roc_auc,
       m['train_pr_auc'] AS train_pr_auc, m['test_pr_auc'] AS test_pr_auc,
       m['cv_accuracy_mean'] AS cv_accuracy_mean, m['cv_accuracy_std'] AS cv_accuracy_std,
       m['cv_precision_mean'] AS cv_precision_mean, m['cv_precision_std'] AS cv_precision_std,
       m['cv_recall_mean'] AS cv_recall_mean, m['cv_recall_std'] AS cv_recall_std, m['cv_f1_mean'] AS cv_f1_mean,
       m['cv_f1_std'] AS cv_f1_std, m['cv_roc_auc_mean'] AS cv_roc_auc_mean, m['cv_roc_auc_std'] AS cv_roc_auc_std,
       m['aic'] AS aic, m['bic'] AS bic, m['pseudo_r_squared'] AS pseudo_r_squared,
       tuning.search_type AS tuning_method, tuning.best_cv_score AS best_cv_score
FROM model_runs LEFT JOIN by_run USING (run_id)
WHERE task_type = 'binary_classification'
