WITH cells AS (
    SELECT city, plan, count(*) AS n FROM subscribers WHERE city IS NOT NULL AND plan IS NOT NULL GROUP BY ALL
),
plans AS (SELECT plan, sum(n) AS plan_total FROM cells GROUP BY plan),
cities AS (SELECT city, sum(n) AS city_total FROM cells GROUP BY city),
frame AS (SELECT *, unnest((SELECT list(plan) FROM plans)) AS plan FROM cities)
SELECT city, plan, coalesce(n, 0) AS row_count, 100 * row_count / city_total AS row_pct,
       100 * row_count / plan_total AS column_pct
FROM frame JOIN plans USING (plan) LEFT JOIN cells USING (city, plan)
