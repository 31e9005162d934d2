WITH usable AS (
    SELECT DISTINCT prediction_id, run_id, logged_at, probability, is_positive
    FROM predictions
    WHERE task_type = 'binary_classification' AND is_positive IS NOT NULL
      AND NOT isnan(probability) AND probability BETWEEN 0 AND 1
)
SELECT run_id, logged_at::DATE AS day,
       count(*) FILTER (says_yes AND is_positive) AS tp, count(*) FILTER (says_yes AND NOT is_positive) AS fp,
       count(*) FILTER (NOT says_yes AND NOT is_positive) AS tn, count(*) FILTER (NOT says_yes AND is_positive) AS fn,
       avg((says_yes = is_positive)::INTEGER) AS accuracy,
       avg(pow(probability - is_positive::INTEGER, 2)) AS brier_score
FROM (SELECT *, probability >= 0.5 AS says_yes FROM usable)
GROUP BY run_id, day
