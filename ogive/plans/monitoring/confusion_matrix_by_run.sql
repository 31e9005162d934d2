WITH usable AS (
    SELECT DISTINCT ON (prediction_id) run_id, actual_class, predicted_class, class_probabilities
    FROM predictions
    WHERE task_type IN ('multiclass_classification', 'ordinal_classification')
        AND actual_class IS NOT NULL AND predicted_class IS NOT NULL
),
labels AS (SELECT DISTINCT run_id, unnest([actual_class, predicted_class]) AS label FROM usable),
classes AS (
    SELECT run_id, label, count(*) FILTER (actual_class = label) AS support,
           coalesce(avg((actual_class = label)::INTEGER) FILTER (predicted_class = label), 0) AS p,
           coalesce(avg((predicted_class = label)::INTEGER) FILTER (actual_class = label), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM labels JOIN usable USING (run_id) GROUP BY run_id, label
),
frame AS (
    SELECT run_id, a.label AS actual_class, b.label AS predicted_class FROM labels a JOIN labels b USING (run_id)
),
cells AS (SELECT run_id, actual_class, predicted_class, count(*) AS n FROM usable GROUP BY ALL),
diagonal AS (SELECT *, label AS actual_class, label AS predicted_class FROM classes)
SELECT run_id, actual_class, predicted_class, coalesce(n, 0) AS row_count, support, p AS precision, r AS recall, f1
FROM frame
LEFT JOIN cells USING (run_id, actual_class, predicted_class)
LEFT JOIN diagonal USING (run_id, actual_class, predicted_class)
