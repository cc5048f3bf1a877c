-- Both rows of the games whose advanced rows have an estimated rating, numbered within the season.
SELECT *, row_number() OVER (PARTITION BY league, season, team ORDER BY game_date, game_id) game_no
FROM (
    SELECT l.*, s.* EXCLUDE (league, game_id, team, season, game_date), l.win AS record,
           if(isfinite(e_off_rating), e_off_rating, NULL) AS e_off_rating,
           if(isfinite(e_def_rating), e_def_rating, NULL) AS e_def_rating,
           if(isfinite(e_net_rating), e_net_rating, NULL) AS e_net_rating,
           if(isfinite(pie), pie, NULL) AS pie
    FROM team_game_log
    JOIN team_game_lines l USING (league, game_id, team)
    JOIN team_game_stats s USING (league, game_id, team)
    JOIN kept_advanced a USING (league, game_id, team_id)
    QUALIFY count_if(isfinite(a.e_off_rating)) OVER (PARTITION BY league, game_id) = 2
)
