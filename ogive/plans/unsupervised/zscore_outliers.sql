WITH cells AS (
    SELECT row_id, variable, if(isnan(x), NULL, x) AS x
    FROM subscribers UNPIVOT INCLUDE NULLS (x FOR variable IN (income, usage_hours, balance, monthly_spend))
),
filled AS (SELECT * REPLACE (coalesce(x, median(x) OVER (PARTITION BY variable)) AS x) FROM cells),
centred AS (
    SELECT row_id, variable, abs(x - median(x) OVER own) AS gap,
           abs(x - avg(x) OVER own) / coalesce(nullif(stddev_pop(x) OVER own, 0), 1) AS z
    FROM filled WINDOW own AS (PARTITION BY variable)
),
scaled AS (
    SELECT row_id, z, 0.6745 * gap / coalesce(nullif(median(gap) OVER (PARTITION BY variable), 0), 1) AS robust
    FROM centred
)
SELECT row_id, max(z) AS z_score, max(z) > 3 AS z_outlier,
       max(robust) AS modified_z_score, max(robust) > 3.5 AS modified_z_outlier
FROM scaled GROUP BY row_id
