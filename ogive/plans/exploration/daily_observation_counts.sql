SELECT try_strptime(login, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])::DATE AS day, count(*) AS row_count
FROM (SELECT trim(last_login, ' ') AS login FROM subscribers)
WHERE regexp_full_match(login, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}') AND day IS NOT NULL
GROUP BY day
