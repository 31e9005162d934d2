WITH original AS (
    SELECT * EXCLUDE (legacy_ref, notes) REPLACE (
        if(isnan(income), NULL, income) AS income, if(isnan(usage_hours), NULL, usage_hours) AS usage_hours,
        if(isnan(usage_change), NULL, usage_change) AS usage_change, if(isnan(balance), NULL, balance) AS balance,
        if(isnan(monthly_spend), NULL, monthly_spend) AS monthly_spend,
        if(isnan(prior_monthly_spend), NULL, prior_monthly_spend) AS prior_monthly_spend
    )
    FROM subscribers
),
edited AS (
    SELECT * REPLACE (coalesce(income, median(income) OVER ()) AS income, coalesce(city, 'Missing') AS city),
           cbrt(balance) AS balance_cuberoot
    FROM original
),
gaps AS (
    SELECT list_sum(list_value(*COLUMNS(*))::INTEGER[]) AS cells
    FROM (SELECT COLUMNS(*) IS NULL FROM edited WHERE churn IS NOT NULL)
)
SELECT 1 AS step, 'fill_numeric_median' AS operation, 'income' AS column_name, count(*) AS rows_before,
       count(*) AS rows_after, count(*) - count(income) AS missing_before,
       (SELECT count(*) - count(income) FROM edited) AS missing_after
FROM original
UNION ALL
SELECT 2, 'fill_categorical_missing_label', 'city', count(*), count(*), count(*) - count(city), 0 FROM original
UNION ALL
SELECT 3, 'cube_root', 'balance', count(*), count(*), count(*) - count(balance), count(*) - count(balance_cuberoot)
FROM edited
UNION ALL
SELECT 4, 'drop_missing_rows_for_column', 'churn', count(*), count(churn), count(*) - count(churn), 0 FROM edited
UNION ALL
SELECT 5, 'drop_all_rows_with_any_missing', NULL, count(*), count(*) FILTER (cells = 0),
       coalesce(sum(cells), 0)::BIGINT, 0
FROM gaps
