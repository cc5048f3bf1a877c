WITH history AS (
    SELECT *, (league, team) AS series, 1 - 2 / 11 AS decay FROM paced_statistics WHERE name = 'pts'
)
SELECT league, game_id, team, amount AS actual,
       avg(amount) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS running_pred,
       if(count(amount) OVER last_ten = 10, avg(amount) OVER last_ten, NULL) AS moving_pred,
       smoothed AS ewma_pred
FROM ({weighted_means})
WINDOW in_order AS (PARTITION BY series ORDER BY game_no),
       last_ten AS (PARTITION BY series ORDER BY game_no ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
