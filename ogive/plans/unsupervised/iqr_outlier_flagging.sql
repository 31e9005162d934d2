WITH cells AS (
    SELECT row_id, variable, if(isnan(x), NULL, x) AS x
    FROM subscribers UNPIVOT INCLUDE NULLS (x FOR variable IN (income, usage_hours, balance, monthly_spend))
),
boxes AS (SELECT variable, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM cells GROUP BY variable),
judged AS (
    SELECT row_id, q3 - q1 AS iqr, greatest(q1 - 1.5 * iqr - x, x - (q3 + 1.5 * iqr), 0) AS excess
    FROM cells JOIN boxes USING (variable)
)
SELECT row_id, bool_or(excess > 1e-9) AS is_outlier,
       max(CASE WHEN excess > 1e-9 AND iqr > 0 THEN excess / iqr ELSE 0 END) AS outlier_score
FROM judged GROUP BY row_id
