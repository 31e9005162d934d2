WITH gaps AS (
    SELECT row_id,
           COLUMNS(* EXCLUDE (row_id)) IS NULL OR typeof(COLUMNS(* EXCLUDE (row_id))) = 'DOUBLE'
               AND COLUMNS(* EXCLUDE (row_id))::VARCHAR LIKE '%nan'
    FROM subscribers
),
listed AS (SELECT row_id, list_value(*COLUMNS(* EXCLUDE (row_id)))::INTEGER[] AS flags FROM gaps)
SELECT row_id, row_number() OVER (ORDER BY row_id) AS row_number, list_sum(flags)::INTEGER AS missing_count,
       100 * missing_count / len(flags) AS missing_pct
FROM listed
