WITH texts AS (
    SELECT variable, cell.stored, CASE WHEN cell.stored <> 'DOUBLE' OR cell.text NOT LIKE '%nan' THEN cell.text END AS v
    FROM (SELECT {'stored': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS "\0" FROM subscribers)
    UNPIVOT (cell FOR variable IN (COLUMNS(*)))
),
parsed AS (
    SELECT *,
           stored = 'TIMESTAMP' OR regexp_full_match(trim(v, ' '), '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}')
               AND try_strptime(trim(v, ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']) IS NOT NULL AS is_date,
           CASE WHEN regexp_full_match(trim(v, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN v::DOUBLE END AS x,
           translate(lower(trim(v, ' ')), '_-', '  ') AS word
    FROM texts
),
facts AS (
    SELECT variable, count(DISTINCT CASE WHEN stored = 'DOUBLE' AND v = '-0.0' THEN '0.0' ELSE v END) AS unique_count,
           unique_count / count(v) AS variety, count(v) FILTER (is_date) / count(v) AS dates,
           avg(length(v)) FILTER (stored = 'VARCHAR') AS mean_length, count(x) / count(v) AS numbers,
           avg((x = round(x))::INTEGER) AS whole, list_distinct(list(x)) AS xs, list_distinct(list(word)) AS words
    FROM parsed GROUP BY variable
)
SELECT variable,
       CASE WHEN unique_count <= 1 THEN 'constant'
            WHEN unique_count = 2 THEN 'binary'
            WHEN dates >= 0.8 THEN 'datetime'
            WHEN regexp_matches(variable, 'id|code|key') AND variety >= 0.9 THEN 'id_like'
            WHEN mean_length >= 30 AND variety >= 0.5 AND unique_count >= 10 THEN 'text'
            WHEN numbers = 1 AND len(xs) >= 3 AND xs <@ [1, 2, 3, 4, 5] OR len(words) >= 3 AND (
                words <@ ['low', 'medium', 'high'] OR words <@ ['poor', 'fair', 'good', 'excellent']
                OR words <@ ['strongly disagree', 'disagree', 'neutral', 'agree', 'strongly agree']
                OR words <@ ['very dissatisfied', 'dissatisfied', 'neutral', 'satisfied', 'very satisfied']
            ) THEN 'ordinal_categorical_candidate'
            WHEN numbers >= 0.95 AND whole >= 0.95 AND (unique_count <= 20 OR variety <= 0.1) THEN 'discrete_numeric'
            WHEN numbers >= 0.95 THEN 'continuous_numeric'
            ELSE 'nominal_categorical' END AS detected_type,
       unique_count
FROM facts
