SELECT run_id, workspace_id, created_at, task_type, model_family, model_name, target,
       coalesce(list_aggregate(features, 'string_agg', ', '), '') AS features, notes
FROM model_runs
WHERE model_family = 'machine_learning'
