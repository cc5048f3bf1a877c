WITH named_amounts AS (
    SELECT league, game_id, team, stat,
           coalesce(sum(amount) OVER (PARTITION BY league, season, team, name ORDER BY game_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) amount
    FROM paced_statistics
    WHERE name = stat
), records AS (
    SELECT league, game_id, team, (sum(win) OVER so_far)::INT AS num_wins,
           (sum(coalesce(team_covered, 0)) OVER so_far)::INT AS num_covers
    FROM form_games
    WINDOW so_far AS (PARTITION BY league, season, team ORDER BY game_no)
)
SELECT *
FROM records
JOIN (SELECT league, game_id, team, COLUMNS(* EXCLUDE (league, game_id, team)) AS "\0_total"
      FROM ({statistic_columns})) USING (league, game_id, team)
