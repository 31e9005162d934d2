WITH logged AS (
    SELECT run_id, count(DISTINCT prediction_id) AS n, min(logged_at) AS first_prediction_at,
           max(logged_at) AS last_prediction_at
    FROM predictions GROUP BY run_id
)
SELECT run_id, workspace_id,
       row_number() OVER (PARTITION BY workspace_id ORDER BY created_at, run_id) AS section_number,
       model_name, task_type, target,
       nullif(list_filter(statistical_summary, lambda e: e.name = 'AIC')[1].value, 'NaN') AS aic,
       nullif(list_filter(statistical_summary, lambda e: e.name = 'BIC')[1].value, 'NaN') AS bic,
       coalesce(n, 0) AS prediction_count, first_prediction_at, last_prediction_at
FROM model_runs LEFT JOIN logged USING (run_id)
