-- The p-value is the finite series for whole degrees of freedom (Abramowitz and Stegun, 26.7.3-4).
WITH leagues AS (
    SELECT league, count(season)::INT AS seasons,
           avg(cover_rate) FILTER (season IS NOT NULL) AS mean_rate,
           stddev_samp(cover_rate) FILTER (season IS NOT NULL) AS std_rate,
           max(cover_rate) FILTER (season IS NULL) AS pooled_rate
    FROM home_and_favourite_rates
    WHERE side = 'home' AND cover_rate IS NOT NULL
    GROUP BY league
), tested AS (
    SELECT *, (mean_rate - 0.5) / (nullif(std_rate, 0) / sqrt(seasons)) AS t_stat,
           atan(abs(t_stat) / sqrt(seasons - 1)) AS angle, (seasons - 1) % 2 AS odd
    FROM leagues
), summed AS (
    SELECT *, sin(angle) * coalesce(list_sum([
               pow(cos(angle), k) * coalesce(list_product([1 - 1 / j FOR j IN range(k, 1, -2)]), 1)
               FOR k IN range(odd, seasons - 2, 2)]), 0) AS series
    FROM tested
)
SELECT league, seasons, mean_rate, std_rate, pooled_rate, t_stat,
       1 - if(odd = 1, 2 / pi() * (angle + series), series) AS p_value,
       (pooled_rate - 0.5) / nullif(std_rate, 0) AS effect_size
FROM summed
