SELECT model_name, bin_no, count(*) AS games, avg(home_win_prob) AS mean_prob,
       avg((home_score > away_score)::INT) AS home_win_rate, avg(ml_won) AS ml_hit_rate,
       avg(ats_won) AS ats_hit_rate
FROM (SELECT *, [k FOR k IN range(1, 11) IF home_win_prob <= k / 10][1]::INT AS bin_no
      FROM graded_bets WHERE game_id IS NOT NULL AND home_win_prob > 0 AND home_win_prob <= 1)
GROUP BY ALL
