WITH named_amounts AS (SELECT * EXCLUDE (name, game_no) FROM paced_statistics WHERE name = stat)
SELECT *
FROM ({statistic_columns})
JOIN (SELECT league, game_id, team, list(amount ORDER BY name) AS opp_stats
      FROM paced_statistics WHERE name <> stat GROUP BY ALL) USING (league, game_id, team)
