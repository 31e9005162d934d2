WITH cells AS (
    SELECT row_id, site, variable, if(isnan(x), NULL, x) AS x
    FROM measurements UNPIVOT INCLUDE NULLS (x FOR variable IN (x1, x2, x3, x4, x5, x6, x7, x8))
),
filled AS (SELECT * REPLACE (coalesce(x, median(x) OVER (PARTITION BY variable)) AS x) FROM cells),
boxes AS (
    SELECT variable, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, q3 - q1 AS iqr
    FROM filled GROUP BY variable
),
scores AS (
    SELECT row_id, max(greatest(q1 - 1.5 * iqr - x, x - (q3 + 1.5 * iqr), 0) / coalesce(nullif(iqr, 0), 1)) AS score
    FROM filled JOIN boxes USING (variable) GROUP BY row_id
)
SELECT row_id, row_number() OVER (ORDER BY score DESC, row_id)::INTEGER AS rank, score AS anomaly_score, site,
       if(isnan(COLUMNS('^x[1-8]$')), NULL, COLUMNS('^x[1-8]$')) AS "\0"
FROM scores JOIN measurements USING (row_id)
WHERE score > 0
QUALIFY rank <= 20
