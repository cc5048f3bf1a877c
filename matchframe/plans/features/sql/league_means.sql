WITH running AS (
    SELECT DISTINCT league, season, game_date, stat,
           avg(amount) OVER (PARTITION BY league, season, stat ORDER BY game_date) AS mean
    FROM paced_statistics
    WHERE name = stat
)
SELECT * REPLACE (lag(mean) OVER (PARTITION BY league, stat ORDER BY game_date, season) AS mean)
FROM running
