WITH marked AS (
    SELECT row_id, age::DOUBLE AS age, if(isnan(income), NULL, income) AS income,
           if(isnan(usage_hours), NULL, usage_hours) AS usage_hours, plan, city,
           row_number() OVER (ORDER BY md5('42:' || row_id)) > ceil(count(*) OVER () / 5) AS is_train
    FROM subscribers
),
levels AS (
    SELECT feature, level, count(*) AS n, (row_number() OVER (ORDER BY feature DESC, level) - 1)::INTEGER AS place
    FROM (SELECT plan, city FROM marked WHERE is_train) UNPIVOT (level FOR feature IN (plan, city))
    GROUP BY feature, level
),
filled AS (
    SELECT row_id, is_train,
           coalesce(age, median(age) FILTER (is_train) OVER ()) AS age,
           coalesce(income, median(income) FILTER (is_train) OVER ()) AS income,
           coalesce(usage_hours, median(usage_hours) FILTER (is_train) OVER ()) AS usage_hours,
           coalesce(plan, (SELECT first(level ORDER BY n DESC, level) FROM levels WHERE feature = 'plan')) AS plan,
           coalesce(city, (SELECT first(level ORDER BY n DESC, level) FROM levels WHERE feature = 'city')) AS city
    FROM marked
)
SELECT row_id, CASE WHEN is_train THEN 'train' ELSE 'test' END AS split,
       (age - avg(age) FILTER (is_train) OVER ())
           / coalesce(nullif(stddev_pop(age) FILTER (is_train) OVER (), 0), 1) AS age_scaled,
       (income - avg(income) FILTER (is_train) OVER ())
           / coalesce(nullif(stddev_pop(income) FILTER (is_train) OVER (), 0), 1) AS income_scaled,
       (usage_hours - avg(usage_hours) FILTER (is_train) OVER ())
           / coalesce(nullif(stddev_pop(usage_hours) FILTER (is_train) OVER (), 0), 1) AS usage_hours_scaled,
       plans.place AS plan_index, cities.place AS city_index, (SELECT count(*) FROM levels)::INTEGER AS indicator_count
FROM filled
LEFT JOIN levels AS plans ON plans.feature = 'plan' AND plans.level = plan
LEFT JOIN levels AS cities ON cities.feature = 'city' AND cities.level = city
