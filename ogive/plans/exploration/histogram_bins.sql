WITH numbers AS (
    SELECT age, income, tenure_months, usage_hours, usage_change, support_tickets, balance,
           monthly_spend, prior_monthly_spend, feedback_score
    FROM subscribers
),
cells AS (
    SELECT variable, if(isnan(x), NULL, x) AS x
    FROM (SELECT COLUMNS(*)::DOUBLE FROM numbers) UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(*)))
),
spans AS (SELECT variable, min(x) AS low, max(x) - min(x) AS width FROM cells WHERE x IS NOT NULL GROUP BY variable),
counts AS (
    SELECT variable, CASE WHEN width = 0 THEN 0 ELSE least(floor(20 * (x - low) / width), 19) END AS bin, count(*) AS n
    FROM cells JOIN spans USING (variable) WHERE x IS NOT NULL GROUP BY ALL
)
SELECT variable, bin::INTEGER AS bin, low + bin * width / 20 AS lower, low + (bin + 1) * width / 20 AS upper,
       coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(20)) AS bin FROM spans) LEFT JOIN counts USING (variable, bin)
