WITH usable AS (
    SELECT DISTINCT prediction_id, run_id, logged_at, probability, is_positive
    FROM predictions
    WHERE task_type = 'binary_classification' AND is_positive IS NOT NULL
      AND NOT isnan(probability) AND probability BETWEEN 0 AND 1
),
bins AS (
    SELECT run_id, unnest(range(1, 11))::INTEGER AS bin
    FROM (SELECT run_id FROM usable GROUP BY run_id HAVING count(DISTINCT is_positive) = 2)
),
placed AS (
    SELECT *, (bin - 1) / 10::DOUBLE AS lower, bin / 10::DOUBLE AS upper,
           (probability > lower OR bin = 1) AND probability <= upper AS inside,
           probability >= lower AND (probability < upper OR bin = 10) AS drawn
    FROM bins JOIN usable USING (run_id)
)
SELECT run_id, bin, lower, upper, count(*) FILTER (inside) AS row_count,
       avg(probability) FILTER (inside) AS mean_probability,
       avg(is_positive::INTEGER) FILTER (inside) AS observed_frequency, count(*) FILTER (drawn) AS histogram_count
FROM placed GROUP BY ALL
