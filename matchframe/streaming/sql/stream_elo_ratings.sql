SELECT league, team, count(*) AS games, last(game_id ORDER BY game_date, game_id) AS last_game_id,
       last(elo ORDER BY game_date, game_id) AS elo
FROM (SELECT *, unnest([home_team, away_team]) AS team,
             unnest([home_rating_after, away_rating_after]) AS elo
      FROM game_results JOIN elo_ratings USING (league, game_id))
GROUP BY league, team
