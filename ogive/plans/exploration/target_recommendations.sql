WITH cells AS (
    SELECT 'monthly_spend' AS target, if(isnan(monthly_spend), NULL, monthly_spend) AS x, NULL AS word FROM subscribers
    UNION ALL SELECT 'churn', churn, NULL FROM subscribers
    UNION ALL SELECT 'tenure_months', tenure_months, NULL FROM subscribers
    UNION ALL SELECT 'plan_type', NULL, plan_type FROM accounts
    UNION ALL SELECT 'claims_count', claims_count, NULL FROM policies
    UNION ALL SELECT 'satisfaction_level', NULL, satisfaction_level FROM survey_responses
),
facts AS (
    SELECT target, count(*) - count(x) - count(word) AS missing_count, count(x) AS numbers, min(x) AS low,
           count(DISTINCT x) + count(DISTINCT word) AS unique_count, avg((x = round(x))::INTEGER) AS whole,
           list_distinct(list(x)) AS xs, list_distinct(list(lower(trim(word, ' ')))) AS words
    FROM cells GROUP BY target
)
SELECT target,
       CASE WHEN unique_count <= 1 THEN 'constant'
            WHEN unique_count = 2 THEN 'binary'
            WHEN len(xs) >= 3 AND xs <@ [1, 2, 3, 4, 5]
                OR len(words) >= 3 AND words <@ ['poor', 'fair', 'good', 'excellent']
                THEN 'ordinal_categorical_candidate'
            WHEN low >= 0 AND whole >= 0.95 AND contains(target, 'count') THEN 'count_like_numeric'
            WHEN whole >= 0.95 AND (unique_count <= 20 OR unique_count / numbers <= 0.1) THEN 'discrete_numeric'
            WHEN numbers > 0 THEN 'continuous_numeric'
            ELSE 'nominal_categorical' END AS target_type,
       missing_count, unique_count,
       CASE target_type
            WHEN 'constant' THEN ['review']
            WHEN 'binary' THEN ['logistic', 'ml_binary']
            WHEN 'ordinal_categorical_candidate' THEN ['ordinal']
            WHEN 'count_like_numeric' THEN ['count_models', 'ml_regression']
            WHEN 'nominal_categorical' THEN ['multinomial', 'ml_multiclass']
            ELSE ['linear', 'ml_regression'] END AS recommended
FROM facts
