WITH gaps AS (
    UNPIVOT (SELECT 'subscribers' AS dataset, COLUMNS(*) IS NULL
             OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan') FROM subscribers)
    ON COLUMNS(* EXCLUDE (dataset, row_id))
    UNION ALL
    UNPIVOT (SELECT 'accounts' AS dataset, COLUMNS(*) IS NULL
             OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan') FROM accounts)
    ON COLUMNS(* EXCLUDE (dataset, row_id))
    UNION ALL
    UNPIVOT (SELECT 'policies' AS dataset, COLUMNS(*) IS NULL
             OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan') FROM policies)
    ON COLUMNS(* EXCLUDE (dataset, row_id))
    UNION ALL
    UNPIVOT (SELECT 'survey_responses' AS dataset, COLUMNS(*) IS NULL
             OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan') FROM survey_responses)
    ON COLUMNS(* EXCLUDE (dataset, row_id))
    UNION ALL
    UNPIVOT (SELECT 'measurements' AS dataset, COLUMNS(*) IS NULL
             OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan') FROM measurements)
    ON COLUMNS(* EXCLUDE (dataset, row_id))
)
SELECT dataset, name AS variable, count(*) FILTER (value) AS missing_count,
       100 * missing_count / count(*) AS missing_pct
FROM gaps GROUP BY dataset, name
