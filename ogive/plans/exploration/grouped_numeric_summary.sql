SELECT account_id, count(*) AS row_count, avg(monthly_spend) AS mean, quantile_cont(monthly_spend, 0.5) AS median,
       stddev_samp(monthly_spend) AS std, min(monthly_spend) AS min, max(monthly_spend) AS max
FROM subscribers
WHERE account_id IS NOT NULL AND NOT isnan(monthly_spend)
GROUP BY account_id
