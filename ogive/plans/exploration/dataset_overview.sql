SELECT 'subscribers' AS dataset,
       count(*) AS row_count,
       (SELECT count(*) - 1 FROM (DESCRIBE subscribers))::INTEGER AS column_count,
       count(*) - count(DISTINCT cells) AS duplicated_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS missing_values
FROM (
    SELECT list_value(*COLUMNS(*)) AS cells
    FROM (
        SELECT CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' THEN COLUMNS(*)::VARCHAR
                    ELSE nullif(TRY_CAST(COLUMNS(*)::VARCHAR AS DOUBLE) + 0.0, 'NaN')::VARCHAR END
        FROM (SELECT * EXCLUDE (row_id) FROM subscribers)
    )
)
UNION ALL
SELECT 'accounts' AS dataset,
       count(*) AS row_count,
       (SELECT count(*) - 1 FROM (DESCRIBE accounts))::INTEGER AS column_count,
       count(*) - count(DISTINCT cells) AS duplicated_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS missing_values
FROM (
    SELECT list_value(*COLUMNS(*)) AS cells
    FROM (
        SELECT CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' THEN COLUMNS(*)::VARCHAR
                    ELSE nullif(TRY_CAST(COLUMNS(*)::VARCHAR AS DOUBLE) + 0.0, 'NaN')::VARCHAR END
        FROM (SELECT * EXCLUDE (row_id) FROM accounts)
    )
)
UNION ALL
SELECT 'policies' AS dataset,
       count(*) AS row_count,
       (SELECT count(*) - 1 FROM (DESCRIBE policies))::INTEGER AS column_count,
       count(*) - count(DISTINCT cells) AS duplicated_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS missing_values
FROM (
    SELECT list_value(*COLUMNS(*)) AS cells
    FROM (
        SELECT CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' THEN COLUMNS(*)::VARCHAR
                    ELSE nullif(TRY_CAST(COLUMNS(*)::VARCHAR AS DOUBLE) + 0.0, 'NaN')::VARCHAR END
        FROM (SELECT * EXCLUDE (row_id) FROM policies)
    )
)
UNION ALL
SELECT 'survey_responses' AS dataset,
       count(*) AS row_count,
       (SELECT count(*) - 1 FROM (DESCRIBE survey_responses))::INTEGER AS column_count,
       count(*) - count(DISTINCT cells) AS duplicated_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS missing_values
FROM (
    SELECT list_value(*COLUMNS(*)) AS cells
    FROM (
        SELECT CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' THEN COLUMNS(*)::VARCHAR
                    ELSE nullif(TRY_CAST(COLUMNS(*)::VARCHAR AS DOUBLE) + 0.0, 'NaN')::VARCHAR END
        FROM (SELECT * EXCLUDE (row_id) FROM survey_responses)
    )
)
UNION ALL
SELECT 'measurements' AS dataset,
       count(*) AS row_count,
       (SELECT count(*) - 1 FROM (DESCRIBE measurements))::INTEGER AS column_count,
       count(*) - count(DISTINCT cells) AS duplicated_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS missing_values
FROM (
    SELECT list_value(*COLUMNS(*)) AS cells
    FROM (
        SELECT CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' THEN COLUMNS(*)::VARCHAR
                    ELSE nullif(TRY_CAST(COLUMNS(*)::VARCHAR AS DOUBLE) + 0.0, 'NaN')::VARCHAR END
        FROM (SELECT * EXCLUDE (row_id) FROM measurements)
    )
)
