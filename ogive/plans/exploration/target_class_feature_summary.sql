WITH labelled AS (
    SELECT unnest(['churn', 'plan']) AS target, unnest([churn::VARCHAR, plan]) AS class_label,
           age, income, tenure_months, usage_hours, usage_change, support_tickets, balance,
           monthly_spend, prior_monthly_spend, feedback_score
    FROM subscribers
)
SELECT target, class_label, feature, count(*) AS row_count, avg(x) AS mean, quantile_cont(x, 0.5) AS median
FROM labelled UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (target, class_label))))
WHERE class_label IS NOT NULL AND NOT isnan(x)
GROUP BY ALL
