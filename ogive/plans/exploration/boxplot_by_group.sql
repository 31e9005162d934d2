WITH spend AS (SELECT city, monthly_spend AS x FROM subscribers WHERE NOT isnan(monthly_spend)),
scoped AS (
    SELECT 'all' AS scope, '' AS category, x FROM spend
    UNION ALL
    SELECT 'city', city, x FROM spend WHERE city IS NOT NULL
),
boxes AS (
    SELECT scope, category, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM scoped GROUP BY ALL
),
judged AS (
    SELECT *, x < q1 - 1.5 * (q3 - q1) - 1e-9 OR x > q3 + 1.5 * (q3 - q1) + 1e-9 AS outside
    FROM scoped JOIN boxes USING (scope, category)
)
SELECT scope, category, count(*) AS row_count, q1, median, q3, min(x) FILTER (NOT outside) AS whisker_low,
       max(x) FILTER (NOT outside) AS whisker_high, count(*) FILTER (outside) AS outlier_count
FROM judged GROUP BY ALL
