WITH numbers AS (
    FROM (SELECT COLUMNS(['age', 'income', 'tenure_months', 'autopay'])::DOUBLE FROM subscribers)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*)))
),
levels AS (
    SELECT feature, level, count(level) AS n
    FROM (SELECT plan, channel, priority, city FROM subscribers)
    UNPIVOT INCLUDE NULLS (level FOR feature IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT feature, CASE feature WHEN 'autopay' THEN 'boolean' ELSE 'numeric' END AS kind, []::VARCHAR[] AS options,
       median(if(isnan(x), NULL, x)) AS default_number, NULL::VARCHAR AS default_text
FROM numbers GROUP BY feature
UNION ALL
SELECT feature, 'categorical', CASE WHEN count(level) <= 50 THEN list_sort(list_distinct(list(level))) ELSE [] END,
       NULL, first(level ORDER BY n DESC, level)
FROM levels GROUP BY feature
