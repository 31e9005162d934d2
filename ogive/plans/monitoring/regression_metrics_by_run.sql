WITH usable AS (
    SELECT DISTINCT prediction_id, run_id, task_type, actual_value AS y, predicted_value AS guess,
           greatest(predicted_value, 1e-12) AS mean
    FROM predictions
    WHERE task_type IN ('regression', 'count_regression') AND NOT isnan(actual_value) AND NOT isnan(predicted_value)
)
SELECT run_id, count(*) AS row_count, sqrt(avg(pow(y - guess, 2))) AS rmse, avg(abs(y - guess)) AS mae,
       CASE WHEN min(y) < max(y) THEN 1 - avg(pow(y - guess, 2)) / var_pop(y) END AS r2,
       CASE WHEN bool_and(task_type = 'count_regression' AND y >= 0)
            THEN avg(2 * (CASE WHEN y > 0 THEN y * ln(y / mean) ELSE 0 END - y + mean)) END AS mean_deviance
FROM usable GROUP BY run_id
