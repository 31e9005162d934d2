WITH numbers AS (
    SELECT row_id, age::DOUBLE AS age, tenure_months::DOUBLE AS tenure_months,
           if(isnan(income), NULL, income) AS income, if(isnan(usage_hours), NULL, usage_hours) AS usage_hours,
           if(isnan(balance), NULL, balance) AS balance, if(isnan(monthly_spend), NULL, monthly_spend) AS monthly_spend
    FROM subscribers
)
SELECT row_id,
       CASE WHEN min(income) OVER () > 0 THEN ln(income) END AS income_log,
       CASE WHEN min(usage_hours) OVER () > -1 THEN ln(1 + usage_hours) END AS usage_hours_log1p,
       CASE WHEN min(tenure_months) OVER () >= 0 THEN sqrt(tenure_months) END AS tenure_months_sqrt,
       cbrt(balance) AS balance_cuberoot,
       CASE WHEN min(abs(income)) OVER () > 0 THEN 1 / income END AS income_reciprocal,
       age * age AS age_squared,
       pow(tenure_months, 3) AS tenure_months_power_3,
       age * income AS age_x_income_interaction,
       CASE WHEN min(abs(income)) OVER () > 0 THEN monthly_spend / income END AS monthly_spend_over_income_ratio,
       CASE WHEN min(balance) OVER () > 0 THEN ln(balance) END AS balance_log
FROM numbers
