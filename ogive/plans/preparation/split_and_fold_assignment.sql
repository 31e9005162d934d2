WITH placed AS (
    SELECT row_id, churn, count(*) OVER () AS n, count(*) OVER (PARTITION BY churn) AS class_n,
           row_number() OVER (ORDER BY md5('42:' || row_id)) - 1 AS place,
           row_number() OVER (PARTITION BY churn ORDER BY md5('42:' || row_id)) - 1 AS class_place
    FROM subscribers WHERE churn IS NOT NULL
)
SELECT row_id, churn,
       CASE WHEN place < ceil(n / 5) THEN 'test' ELSE 'train' END AS random_split, (place % 5)::INTEGER AS fold,
       CASE WHEN class_place < round(class_n / 5) THEN 'test' ELSE 'train' END AS stratified_split,
       (class_place % 5)::INTEGER AS stratified_fold
FROM placed
