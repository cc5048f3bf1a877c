SELECT league, model_name, count(game_id) AS settled, count(*) - count(game_id) AS pending,
       count(*) FILTER (ats_won = 1) AS ats_wins, count(*) FILTER (ats_won = 0) AS ats_losses,
       count(*) FILTER (ml_won = 1) AS ml_wins, count(*) FILTER (ml_won = 0) AS ml_losses,
       count(*) FILTER (total_won = 1) AS total_wins, count(*) FILTER (total_won = 0) total_losses
FROM graded_bets
WHERE model_name IS NOT NULL
GROUP BY league, model_name
