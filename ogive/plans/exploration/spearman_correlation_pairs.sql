WITH cells AS (
    SELECT row_id, unnest(range(6)) AS place,
           unnest(['age', 'income', 'usage_hours', 'support_tickets', 'monthly_spend', 'feedback_score']) AS variable,
           unnest([age, income, usage_hours, support_tickets, monthly_spend, feedback_score]) AS x
    FROM subscribers
),
pairs AS (
    SELECT a.variable AS variable_1, b.variable AS variable_2, a.x, b.x AS y
    FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.place < b.place
    WHERE NOT isnan(a.x) AND NOT isnan(b.x)
),
ranked AS (
    SELECT variable_1, variable_2,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank, (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM pairs
    WINDOW by_x AS (PARTITION BY variable_1, variable_2 ORDER BY x),
           by_y AS (PARTITION BY variable_1, variable_2 ORDER BY y)
)
SELECT variable_1, variable_2, count(*) AS complete_rows, corr(x_rank, y_rank) AS correlation
FROM ranked
GROUP BY variable_1, variable_2
HAVING min(x_rank) < max(x_rank) AND min(y_rank) < max(y_rank)
