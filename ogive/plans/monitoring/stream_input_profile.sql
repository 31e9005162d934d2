WITH numbers AS (
    SELECT age, income, tenure_months, usage_hours, usage_change, support_tickets, balance,
           monthly_spend, prior_monthly_spend, feedback_score
    FROM subscribers
),
cells AS (
    SELECT variable, if(isnan(x), NULL, x) AS x
    FROM (SELECT COLUMNS(*)::DOUBLE FROM numbers) UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(*)))
)
SELECT variable, count(*) AS row_count, count(*) - count(x) AS missing_count,
       100 * missing_count / row_count AS missing_pct, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       max(x) AS max
FROM cells GROUP BY variable
