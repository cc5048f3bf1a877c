WITH means AS (
    SELECT league, game_id, team,
           if(count(COLUMNS(* EXCLUDE (league, game_id, team, season, game_date, complete)))
                  OVER last_ten >= 5,
              avg(COLUMNS(* EXCLUDE (league, game_id, team, season, game_date, complete)))
                  OVER last_ten, NULL) AS "\0_r10"
    FROM team_game_stats
    WINDOW last_ten AS (
        PARTITION BY league, season, team ORDER BY game_date, game_id ROWS 9 PRECEDING)
)
SELECT means.*, avg(win) OVER last_ten AS record_l10,
       avg(coalesce(team_covered, 0)) OVER last_ten AS record_ats_l10
FROM means JOIN team_game_lines USING (league, game_id, team)
WINDOW last_ten AS (PARTITION BY league, season, team ORDER BY game_date, game_id ROWS 9 PRECEDING)
