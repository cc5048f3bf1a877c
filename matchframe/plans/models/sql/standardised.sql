-- Standardises the `features` of `split_rows` by the rows whose `split_name` is train.
WITH cells AS (
    SELECT * EXCLUDE (features), unnest(features) AS amount, generate_subscripts(features, 1) place
    FROM split_rows
), scaling AS (
    SELECT place, avg(amount) AS mean, stddev_pop(amount) AS deviation
    FROM cells WHERE split_name = 'train' GROUP BY place
)
SELECT * EXCLUDE (place, amount, mean, deviation),
       list(if(deviation >= 1e-12, (amount - mean) / deviation, 0) ORDER BY place) AS features
FROM cells LEFT JOIN scaling USING (place)
GROUP BY ALL
