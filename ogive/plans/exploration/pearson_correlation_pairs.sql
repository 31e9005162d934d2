WITH cells AS (
    SELECT row_id, unnest(range(10)) AS place,
           unnest(['age', 'income', 'tenure_months', 'usage_hours', 'usage_change', 'support_tickets', 'balance',
                   'monthly_spend', 'prior_monthly_spend', 'feedback_score']) AS variable,
           unnest([age, income, tenure_months, usage_hours, usage_change, support_tickets, balance, monthly_spend,
                   prior_monthly_spend, feedback_score]) AS x
    FROM subscribers
),
pairs AS (
    SELECT a.variable AS variable_1, b.variable AS variable_2, a.x, b.x AS y
    FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.place < b.place
    WHERE NOT isnan(a.x) AND NOT isnan(b.x)
)
SELECT variable_1, variable_2, count(*) AS complete_rows, corr(x, y) AS correlation,
       CASE sign(correlation) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'none' END AS direction,
       abs(correlation) >= 0.8 AS is_high,
       CASE WHEN count(*) >= 3 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 3 THEN regr_intercept(y, x) END AS intercept
FROM pairs
GROUP BY variable_1, variable_2
HAVING min(x) < max(x) AND min(y) < max(y)
