WITH history AS (
    SELECT *, (league, team, name) AS series, 1 - 2 / 20 AS decay FROM paced_statistics
), differences AS (
    SELECT league, game_id, team, name, stat, smoothed - mean AS amount
    FROM ({weighted_means}) JOIN league_means USING (league, season, game_date, stat)
), named_amounts AS (SELECT * EXCLUDE (name) FROM differences WHERE name = stat)
SELECT *
FROM (SELECT league, game_id, team, COLUMNS(* EXCLUDE (league, game_id, team)) AS "\0_rel"
      FROM ({statistic_columns}))
JOIN (SELECT league, game_id, team, list(amount ORDER BY name || '_rel') AS opp_features
      FROM differences WHERE name <> stat GROUP BY ALL) USING (league, game_id, team)
