WITH kept AS (
    SELECT * REPLACE (if(isnan(income), NULL, income) AS income) FROM subscribers WHERE NOT isnan(monthly_spend)
),
top_plan AS (SELECT plan FROM kept WHERE plan IS NOT NULL GROUP BY plan ORDER BY count(*) DESC, plan LIMIT 1)
SELECT row_id, monthly_spend,
       coalesce(income, (SELECT avg(income) FROM kept)) AS income,
       coalesce(age, (SELECT quantile_cont(age::DOUBLE, 0.5) FROM kept)) AS age,
       coalesce(plan, (FROM top_plan)) AS plan,
       coalesce(city, 'Missing') AS city
FROM kept
