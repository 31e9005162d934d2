WITH spend AS (SELECT row_id, city, monthly_spend FROM subscribers WHERE NOT isnan(monthly_spend)),
boxes AS (
    SELECT city, quantile_cont(monthly_spend, 0.25) AS q1, quantile_cont(monthly_spend, 0.75) AS q3
    FROM spend GROUP BY city
)
SELECT row_id, city, monthly_spend
FROM spend JOIN boxes USING (city)
WHERE monthly_spend < q1 - 1.5 * (q3 - q1) - 1e-9 OR monthly_spend > q3 + 1.5 * (q3 - q1) + 1e-9
