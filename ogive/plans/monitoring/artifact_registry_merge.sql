WITH events AS (
    SELECT DISTINCT * FROM workspace_events
    WHERE action <> 'save_artifact' OR run_id <> '' AND coalesce(artifact_run_id, run_id) = run_id
)
SELECT workspace_id, run_id, artifact_path, event_id, occurred_at AS saved_at
FROM events AS saved
WHERE action = 'save_artifact' AND NOT EXISTS (
    FROM events AS later
    WHERE later.workspace_id = saved.workspace_id
        AND (later.occurred_at, later.event_id) > (saved.occurred_at, saved.event_id)
        AND (later.action IN ('clear_artifacts', 'upload', 'clean', 'transform', 'reset')
             OR later.action IN ('save_artifact', 'remove_artifact') AND later.run_id = saved.run_id)
)
