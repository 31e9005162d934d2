SELECT row_id, signed_up_at, monthly_spend,
       avg(monthly_spend) OVER (ORDER BY signed_up_at, row_id ROWS 29 PRECEDING) AS rolling_mean
FROM subscribers
WHERE signed_up_at IS NOT NULL AND NOT isnan(monthly_spend)
