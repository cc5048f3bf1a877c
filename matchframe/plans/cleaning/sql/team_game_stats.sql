WITH basic_rows AS (
    SELECT * REPLACE (if(isfinite(fg_pct + fg3_pct + ft_pct), fg_pct, NULL) AS fg_pct)
    FROM kept_basic
), advanced_rows AS (
    SELECT league, game_id, team_id, team_name, team_abbreviation, team_city, mins,
           if(isfinite(COLUMNS('.*(rating|pct|ast_|pace|poss|pie).*')),
              COLUMNS('.*(rating|pct|ast_|pace|poss|pie).*'), NULL) AS "\0"
    FROM kept_advanced
), scoring_rows AS (
    SELECT league, game_id, team_id, team_name, team_abbreviation, team_city, mins,
           if(isfinite(COLUMNS('pct_.*')), COLUMNS('pct_.*'), NULL) AS "\0"
    FROM kept_scoring
), tracking_rows AS (
    SELECT * REPLACE (if(isfinite(dist), dist, NULL) AS dist,
                      if(isfinite(cfg_pct + ufg_pct + fg_pct + dfg_pct), fg_pct, NULL) AS fg_pct)
    FROM kept_tracking
), filled AS (
    SELECT league, game_id, team_id, true AS complete FROM (
        SELECT league, game_id, team_id FROM basic_rows WHERE COLUMNS(*) IS NOT NULL
        INTERSECT SELECT league, game_id, team_id FROM advanced_rows WHERE COLUMNS(*) IS NOT NULL
        INTERSECT SELECT league, game_id, team_id FROM scoring_rows WHERE COLUMNS(*) IS NOT NULL
        INTERSECT SELECT league, game_id, team_id FROM tracking_rows WHERE COLUMNS(*) IS NOT NULL
    )
)
SELECT league, game_id, g.team, g.season, g.game_date, coalesce(complete, false) AS complete,
       fgm - fg3m AS fg2m, fga - fg3a AS fg2a, fg3m, fg3a, ftm, fta, oreb, dreb, reb, b.ast,
       stl, blk, tov, pf, pts, plus_minus, off_rating, def_rating, net_rating, pace, poss, dist,
       orbc, drbc, rbc, tchs, sast, ftast, passes, cfgm, cfga, ufgm, ufga, dfgm, dfga,
       try_cast(trunc(pts * pct_pts_2pt_mr) AS INT) AS pts_2pt_mr,
       try_cast(trunc(pts * pct_pts_fb) AS INT) AS pts_fb,
       try_cast(trunc(pts * pct_pts_off_tov) AS INT) AS pts_off_tov,
       try_cast(trunc(pts * pct_pts_paint) AS INT) AS pts_paint,
       try_cast(trunc((fgm - fg3m) * pct_ast_2pm) AS INT) AS ast_2pm,
       try_cast(trunc(fg3m * pct_ast_3pm) AS INT) AS ast_3pm,
       try_cast(trunc((fgm - fg3m) * pct_uast_2pm) AS INT) AS uast_2pm,
       try_cast(trunc(fg3m * pct_uast_3pm) AS INT) AS uast_3pm
FROM team_game_log g
JOIN basic_rows b USING (league, game_id, team_id)
LEFT JOIN advanced_rows USING (league, game_id, team_id)
LEFT JOIN scoring_rows USING (league, game_id, team_id)
LEFT JOIN tracking_rows USING (league, game_id, team_id)
LEFT JOIN filled USING (league, game_id, team_id)
