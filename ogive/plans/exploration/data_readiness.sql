WITH texts AS (
    SELECT variable, cell.stored, CASE WHEN cell.stored <> 'DOUBLE' OR cell.text NOT LIKE '%nan' THEN cell.text END AS v
    FROM (SELECT {'stored': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS "\0"
          FROM (SELECT * EXCLUDE (row_id) FROM subscribers))
    UNPIVOT (cell FOR variable IN (COLUMNS(*)))
),
facts AS (
    SELECT variable, count(*) AS n, count(v) AS filled,
           count(DISTINCT CASE WHEN stored = 'DOUBLE' AND v = '-0.0' THEN '0.0' ELSE v END) AS unique_count,
           count(v) FILTER (
               stored = 'TIMESTAMP'
               OR regexp_full_match(trim(v, ' '), '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}')
               AND try_strptime(trim(v, ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']) IS NOT NULL
           ) AS dates,
           variable IN ('plan', 'channel', 'city', 'priority', 'feedback_score') AS is_categorical
    FROM texts GROUP BY variable
)
SELECT variable, unique_count, (n - filled) / n >= 0.4 AS high_missing, unique_count <= 1 AS is_constant,
       unique_count > 2 AND dates >= 0.8 * filled AS is_datetime,
       unique_count > 2 AND unique_count >= 0.9 * filled AND NOT is_datetime
           AND regexp_matches(variable, 'id|code|key') AS id_like,
       (is_categorical OR variable = 'notes') AND (unique_count >= 20 OR unique_count >= n / 2) AS high_cardinality,
       (is_categorical OR variable IN ('autopay', 'churn')) AND unique_count BETWEEN 2 AND 20 AS possible_grouping
FROM facts
