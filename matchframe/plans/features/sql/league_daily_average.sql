WITH named_amounts AS (SELECT * RENAME (mean AS amount) FROM league_means)
SELECT league, season, game_date, COLUMNS(* EXCLUDE (league, season, game_date)) AS "\0_la"
FROM ({statistic_columns})
