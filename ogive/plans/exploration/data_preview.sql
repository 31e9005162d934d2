SELECT * REPLACE (
    if(isnan(income), NULL, income) AS income, if(isnan(usage_hours), NULL, usage_hours) AS usage_hours,
    if(isnan(usage_change), NULL, usage_change) AS usage_change, if(isnan(balance), NULL, balance) AS balance,
    if(isnan(monthly_spend), NULL, monthly_spend) AS monthly_spend,
    if(isnan(prior_monthly_spend), NULL, prior_monthly_spend) AS prior_monthly_spend
)
FROM subscribers ORDER BY row_id LIMIT 50
