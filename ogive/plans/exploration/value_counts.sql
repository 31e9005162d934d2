WITH chosen AS (SELECT account_id, plan, channel, city, priority, feedback_score, autopay FROM subscribers)
SELECT variable, value, count(*) AS row_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM chosen) UNPIVOT (value FOR variable IN (COLUMNS(*)))
GROUP BY ALL
