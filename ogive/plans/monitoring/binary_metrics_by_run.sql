WITH usable AS (
    SELECT DISTINCT prediction_id, run_id, logged_at, probability, is_positive
    FROM predictions
    WHERE task_type = 'binary_classification' AND is_positive IS NOT NULL
      AND NOT isnan(probability) AND probability BETWEEN 0 AND 1
),
decided AS (
    SELECT usable.*, coalesce(if(isnan(preprocessing.threshold), NULL, preprocessing.threshold), 0.5) AS cut,
           probability >= cut AS says_yes
    FROM usable LEFT JOIN model_runs USING (run_id)
)
SELECT run_id, cut AS threshold,
       count(*) FILTER (says_yes AND is_positive) AS tp, count(*) FILTER (says_yes AND NOT is_positive) AS fp,
       count(*) FILTER (NOT says_yes AND NOT is_positive) AS tn, count(*) FILTER (NOT says_yes AND is_positive) AS fn,
       avg((says_yes = is_positive)::INTEGER) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       avg(pow(probability - is_positive::INTEGER, 2)) AS brier_score
FROM decided GROUP BY run_id, cut
