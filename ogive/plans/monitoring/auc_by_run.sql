WITH usable AS (
    SELECT DISTINCT prediction_id, run_id, logged_at, probability, is_positive
    FROM predictions
    WHERE task_type = 'binary_classification' AND is_positive IS NOT NULL
      AND NOT isnan(probability) AND probability BETWEEN 0 AND 1
),
marks AS (
    SELECT run_id, probability AS threshold, is_positive FROM usable
    UNION ALL
    SELECT DISTINCT run_id, unnest([0, 1]), NULL FROM usable
),
counts AS (
    SELECT DISTINCT run_id, threshold,
           count(*) FILTER (is_positive) OVER down AS tp, count(*) FILTER (NOT is_positive) OVER down AS fp,
           count(*) FILTER (is_positive) OVER run AS p, count(*) FILTER (NOT is_positive) OVER run AS n
    FROM marks
    WINDOW run AS (PARTITION BY run_id), down AS (PARTITION BY run_id ORDER BY threshold DESC)
),
curves AS (
    SELECT *, coalesce(tp / nullif(p, 0), 0) AS tpr, coalesce(fp / nullif(n, 0), 0) AS fpr,
           coalesce(tp / nullif(tp + fp, 0), 1) AS precision
    FROM counts
),
steps AS (
    SELECT *, lag(tpr) OVER down AS last_tpr, lag(fpr) OVER down AS last_fpr,
           lag(precision) OVER down AS last_precision,
           CASE WHEN tp = 0 THEN 0 ELSE 2 * tp / (tp + fp + p) END AS f1
    FROM curves WINDOW down AS (PARTITION BY run_id ORDER BY threshold DESC)
)
SELECT run_id, p + n AS row_count,
       CASE WHEN p > 0 AND n > 0
            THEN sum((fpr - coalesce(last_fpr, 0)) * (tpr + coalesce(last_tpr, 0)) / 2) END AS roc_auc,
       CASE WHEN p > 0 AND n > 0 THEN sum((tpr - coalesce(last_tpr, 0)) * precision) END AS average_precision,
       CASE WHEN p > 0 THEN sum((tpr - last_tpr) * (precision + last_precision) / 2) END AS pr_auc_trapezoid,
       first(threshold ORDER BY f1 DESC, threshold) AS best_threshold, max(f1) AS best_f1
FROM steps GROUP BY run_id, p, n
