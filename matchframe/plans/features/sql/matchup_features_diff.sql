WITH appearances AS (SELECT *, game_id AS fixture FROM rated_sides)
SELECT league, game_id, team, a.season, a.game_date,
       home_game, point_diff, win, team_covered, diffs,
       if(home_game = 1, home_rating_before, away_rating_before) AS team_rating_i,
       if(home_game = 1, away_rating_before, home_rating_before) AS opp_rating_i,
       if(home_game = 1, home_win_prob, 1 - home_win_prob) AS team_elo_pred,
       if(home_game = 1, margin_pred, 0 - margin_pred) AS elo_mov_pred, spread, ml,
       if(home_game = 1, home_rating_after, away_rating_after) AS team_rating_n,
       if(home_game = 1, away_rating_after, home_rating_after) AS opp_rating_n
FROM appearances a
JOIN ({side_differences}) USING (league, fixture, home_game)
JOIN rated_game_ratings USING (league, game_id)
