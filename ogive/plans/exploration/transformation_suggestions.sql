WITH numbers AS (
    SELECT age, income, tenure_months, usage_hours, usage_change, support_tickets, balance,
           monthly_spend, prior_monthly_spend, feedback_score
    FROM subscribers
),
cells AS (
    SELECT variable, if(isnan(x), NULL, x) AS x
    FROM (SELECT COLUMNS(*)::DOUBLE FROM numbers) UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(*)))
),
boxes AS (SELECT variable, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM cells GROUP BY variable),
facts AS (
    SELECT variable, count(x) AS n, count(DISTINCT x) AS levels, min(x) AS low, max(x) AS high,
           CASE WHEN n = 0 THEN NULL WHEN n < 3 OR levels = 1 THEN 0 ELSE skewness(x) END AS skew,
           avg((x = round(x))::INTEGER) AS whole, count(*) FILTER (x = 0) AS zero_count,
           count(*) FILTER (x < 0) AS negative_count,
           count(*) FILTER (q3 > q1 AND greatest(q1 - x, x - q3) > 1.5 * (q3 - q1) + 1e-9) AS outlier_count
    FROM cells JOIN boxes USING (variable) GROUP BY variable
)
SELECT variable, skew AS skewness, zero_count, negative_count, outlier_count,
       CASE WHEN n = 0 THEN 'all_missing'
            WHEN levels <= 5 THEN 'too_few_unique_values'
            WHEN low >= 0 AND high <= 100 AND whole >= 0.95 AND skew >= 1 THEN 'count_like_right_skew'
            WHEN negative_count > 0 AND abs(skew) >= 1 THEN 'skewed_with_negative_values'
            WHEN zero_count > 0 AND skew >= 1 THEN 'right_skewed_with_zero_values'
            WHEN low > 0 AND abs(skew) >= 1 THEN 'positive_high_skew'
            WHEN outlier_count / n >= 0.05 THEN 'many_iqr_outliers'
            WHEN abs(skew) <= 0.5 THEN 'roughly_symmetric'
            ELSE 'mild_skew' END AS detected_issue,
       CASE detected_issue
            WHEN 'count_like_right_skew' THEN ['Square root', 'Log1p', 'Yeo-Johnson']
            WHEN 'skewed_with_negative_values' THEN ['Yeo-Johnson', 'Cube root']
            WHEN 'right_skewed_with_zero_values' THEN ['Log1p', 'Square root', 'Yeo-Johnson']
            WHEN 'positive_high_skew' THEN ['Log', 'Square root', 'Box-Cox', 'Yeo-Johnson']
            WHEN 'mild_skew' THEN ['Yeo-Johnson']
            ELSE [] END AS suggested_methods
FROM facts
