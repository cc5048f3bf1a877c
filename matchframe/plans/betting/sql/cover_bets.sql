SELECT league, model_name, game_id, season, game_date, prob_avg, (prob_avg > 0.5)::INT AS bet_home,
       ((prob_avg > 0.5) = (home_score - away_score + home_spread > 0))::INT AS bet_won,
       prob_avg < 0.47 OR prob_avg > 0.53 AS confident
FROM (SELECT *, (home_cover_prob + (1 - away_cover_prob)) / 2 AS prob_avg FROM graded_bets)
WHERE prob_avg IS NOT NULL AND home_score - away_score + home_spread <> 0
