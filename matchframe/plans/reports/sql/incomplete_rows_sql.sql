SELECT league, game_id, team_id, game_date, matchup,
       (sum(missing::INT) FILTER (table_name = 'basic'))::INT AS basic_nulls,
       (sum(missing::INT) FILTER (table_name = 'advanced'))::INT AS advanced_nulls,
       (sum(missing::INT) FILTER (table_name = 'scoring'))::INT AS scoring_nulls,
       (sum(missing::INT) FILTER (table_name = 'tracking'))::INT AS tracking_nulls
FROM kept_basic JOIN boxscore_cells USING (league, game_id, team_id)
WHERE season = '2022-23'
GROUP BY league, game_id, team_id, game_date, matchup
HAVING bool_or(missing) OR count(DISTINCT table_name) < 4
