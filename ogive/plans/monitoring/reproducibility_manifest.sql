WITH events AS (
    SELECT *, row_number() OVER backwards AS age,
           count(*) FILTER (action IN ('upload', 'reset')) OVER backwards AS later_restarts
    FROM (SELECT DISTINCT * FROM workspace_events)
    WINDOW backwards AS (PARTITION BY workspace_id ORDER BY occurred_at DESC, event_id DESC)
),
workspaces AS (
    SELECT workspace_id,
           first(row_count ORDER BY age) FILTER (action = 'upload') AS original_rows,
           first(column_count ORDER BY age) FILTER (action = 'upload') AS original_columns,
           first(row_count ORDER BY age) FILTER (is_edit) AS working_rows,
           first(column_count ORDER BY age) FILTER (is_edit) AS working_columns,
           count(*) FILTER (action = 'clean' AND later_restarts = 0) AS cleaning_steps,
           count(*) FILTER (action = 'transform' AND later_restarts = 0) AS transformation_steps,
           max(occurred_at) FILTER (action = 'upload') AS uploaded_at
    FROM (SELECT *, action IN ('upload', 'clean', 'transform', 'reset') AS is_edit FROM events)
    GROUP BY workspace_id
)
SELECT w.* EXCLUDE (uploaded_at), run_id AS latest_run_id, model_name, target, split_config.test_size AS test_size,
       split_config.random_state AS random_state, split_config.cv_folds AS cv_folds,
       tuning.search_type AS tuning_method
FROM workspaces AS w
LEFT JOIN model_runs AS r ON r.workspace_id = w.workspace_id AND created_at >= coalesce(uploaded_at, created_at)
QUALIFY row_number() OVER (PARTITION BY w.workspace_id ORDER BY created_at DESC, run_id DESC) = 1
