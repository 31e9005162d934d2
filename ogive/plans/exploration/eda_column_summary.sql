WITH numbers AS (
    SELECT age, income, tenure_months, usage_hours, usage_change, support_tickets, balance,
           monthly_spend, prior_monthly_spend, feedback_score
    FROM subscribers
),
cells AS (
    SELECT variable, if(isnan(x), NULL, x) AS x
    FROM (SELECT COLUMNS(*)::DOUBLE FROM numbers) UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(*)))
),
texts AS (
    SELECT variable, cell.stored, CASE WHEN cell.stored <> 'DOUBLE' OR cell.text NOT LIKE '%nan' THEN cell.text END AS v
    FROM (SELECT {'stored': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS "\0"
          FROM (SELECT * EXCLUDE (row_id) FROM subscribers))
    UNPIVOT (cell FOR variable IN (COLUMNS(*)))
),
totals AS (
    SELECT variable, count(*) AS n, count(*) - count(v) AS missing_count,
           count(DISTINCT CASE WHEN stored = 'DOUBLE' AND v = '-0.0' THEN '0.0' ELSE v END) AS unique_count
    FROM texts GROUP BY variable
),
described AS (
    SELECT variable, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max,
           CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skewness,
           CASE WHEN count(x) < 4 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE kurtosis(x) END AS kurtosis
    FROM cells GROUP BY variable
),
tops AS (
    SELECT variable, CASE WHEN stored = 'TIMESTAMP' THEN v[:19] ELSE v END AS top_value, count(*) AS top_count
    FROM texts
    WHERE v IS NOT NULL AND variable NOT IN (SELECT variable FROM described)
    GROUP BY variable, stored, v
    QUALIFY row_number() OVER (
        PARTITION BY variable ORDER BY count(*) DESC, CASE WHEN stored LIKE '%INT%' THEN v::BIGINT END, v
    ) = 1
)
SELECT variable, missing_count, 100 * missing_count / n AS missing_pct, unique_count,
       mean, std, min, q1, median, q3, max, skewness, kurtosis, top_value, top_count, 100 * top_count / n AS top_pct
FROM totals LEFT JOIN described USING (variable) LEFT JOIN tops USING (variable)
