WITH complete AS (
    SELECT * FROM subscribers
    WHERE age IS NOT NULL AND NOT isnan(income) AND NOT isnan(prior_monthly_spend)
        AND plan IS NOT NULL AND city IS NOT NULL
),
sparse AS (
    SELECT list_filter(
        [CASE WHEN count(DISTINCT plan) >= least(20, count(*) / 2) THEN 'plan' END,
         CASE WHEN count(DISTINCT city) >= least(20, count(*) / 2) THEN 'city' END],
        lambda name: name IS NOT NULL
    ) FROM subscribers
),
classes AS (SELECT count(*) AS n FROM complete WHERE churn IS NOT NULL GROUP BY churn),
plans AS (
    SELECT 'monthly_spend' AS target, count(if(isnan(monthly_spend), NULL, monthly_spend)) AS n, NULL AS smallest,
           NULL AS zero_ratio
    FROM complete
    UNION ALL SELECT 'churn', coalesce(sum(n), 0)::BIGINT, min(n), NULL FROM classes
    UNION ALL SELECT 'support_tickets', count(support_tickets), NULL, avg((support_tickets = 0)::INTEGER) FROM complete
)
SELECT target, n AS complete_rows, n BETWEEN 1 AND 5 AS too_few_rows, (FROM sparse) AS high_cardinality_features,
       list_filter(
           ['age', 'income', 'prior_monthly_spend', 'plan', 'city'],
           lambda name: regexp_matches(name, target || '|target|outcome|label|response|result')
       ) AS leakage_features,
       smallest / 5 AS events_per_variable, smallest / 5 < 10 AS low_events, smallest / n <= 0.25 AS rare_class,
       zero_ratio, zero_ratio >= 0.3 AS many_zeros
FROM plans
