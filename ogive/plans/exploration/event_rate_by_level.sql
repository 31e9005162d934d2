SELECT feature, feature_value, count(*) AS row_count, count(*) FILTER (churn = 1) AS event_count,
       avg((churn = 1)::INTEGER) AS event_rate
FROM (SELECT churn, plan, channel, city, priority, autopay::VARCHAR AS autopay FROM subscribers WHERE churn IS NOT NULL)
UNPIVOT (feature_value FOR feature IN (plan, channel, city, priority, autopay))
GROUP BY ALL
