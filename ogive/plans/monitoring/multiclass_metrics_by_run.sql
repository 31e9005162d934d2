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
sums AS (
    SELECT run_id, list(label) AS seen, sum(p) AS p, sum(r) AS r, sum(f1) AS f1,
           sum(f1 * support) / sum(support) AS weighted_f1
    FROM classes GROUP BY run_id
),
orders AS (
    SELECT run_id, preprocessing.classes AS levels
    FROM model_runs JOIN sums USING (run_id)
    WHERE task_type = 'ordinal_classification' AND list_has_all(preprocessing.classes, seen)
),
judged AS (
    SELECT *, nullif(list_filter(class_probabilities, lambda c: c.label = actual_class)[1].probability, 'NaN') AS given
    FROM usable LEFT JOIN orders USING (run_id)
),
overall AS (
    SELECT run_id, levels, count(*) AS row_count, avg((actual_class = predicted_class)::INTEGER) AS accuracy,
           CASE WHEN count(given) = count(*) THEN avg(-ln(least(greatest(given, pow(2, -52)), 1))) END AS log_loss,
           avg(abs(list_position(levels, actual_class) - list_position(levels, predicted_class))) AS ordered_mae
    FROM judged GROUP BY run_id, levels
)
SELECT run_id, row_count, accuracy, p / k AS macro_precision, r / k AS macro_recall, f1 / k AS macro_f1,
       weighted_f1, log_loss, ordered_mae
FROM (SELECT *, list_unique(coalesce(levels, seen))::BIGINT AS k FROM overall JOIN sums USING (run_id))
