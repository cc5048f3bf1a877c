WITH replayed_games AS (
    SELECT *, 69 AS home_edge, 'winner' AS gap_rule FROM game_results WHERE season <= '2020-21'
), starting_ratings AS (SELECT * FROM no_ratings)
SELECT league, team, elo, game_id AS last_game_id, game_date AS last_game_date
FROM (SELECT *, unnest([home_team, away_team]) AS team,
             unnest([home_rating_after, away_rating_after]) AS elo
      FROM ({elo_replay}))
QUALIFY step = max(step) OVER (PARTITION BY league, team)
