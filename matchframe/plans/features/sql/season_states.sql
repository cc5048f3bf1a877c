-- A team's season form before its game number `game_no`, up to one past its last, without warm-up.
WITH measured AS (
    SELECT league, season, game_id, team, game_no, stat, amount
    FROM rated_sides UNPIVOT INCLUDE NULLS (amount FOR stat IN (
        record, fg2m, fg2a, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, stl, blk, tov, pf, pts,
        plus_minus, e_off_rating, e_def_rating, e_net_rating, poss, pie, pts_2pt_mr, pts_fb,
        pts_off_tov, pts_paint, ast_2pm, ast_3pm, uast_2pm, uast_3pm, ats_diff, team_covered))
), amounts AS (
    SELECT league, season, team, game_no, stat || '_team' AS name, amount, 0.9::DOUBLE AS decay
    FROM measured WHERE stat <> 'team_covered'
    UNION ALL
    SELECT league, t.season, t.team, t.game_no, stat || '_opp',
           if(stat = 'team_covered', coalesce(o.amount, 0), o.amount), 0.9
    FROM measured t JOIN measured o USING (league, game_id, stat) WHERE o.team <> t.team
    UNION ALL
    SELECT league, season, team, game_no,
           unnest(['wl_pct', 'ats_pct', 'avg_spread', 'avg_ml', 'avg_ats_diff']),
           unnest([win, coalesce(team_covered, 0), spread, ml, ats_diff]), 1
    FROM rated_sides
), history AS (
    SELECT *, (league, season, team, name) AS series
    FROM (SELECT * FROM amounts UNION ALL
          SELECT league, season, team, max(game_no) + 1, name, NULL, decay
          FROM amounts GROUP BY ALL)
), states AS (
    SELECT league, season, team, game_no, name, smoothed AS amount, decay = 1 OR seen >= 5 AS warm
    FROM ({weighted_means})
), means AS (
    SELECT struct_pack(league, season, team, game_no) AS point,
           replace(regexp_replace(name, '_(team|opp)$', ''), 'poss', 'tempo') AS stat,
           max(amount) FILTER (ends_with(name, '_team')) AS own,
           max(amount) FILTER (ends_with(name, '_opp')) AS allowed
    FROM states
    GROUP BY ALL
)
SELECT *, false AS is_ratio FROM states
UNION ALL
SELECT point.league, point.season, point.team, point.game_no,
       ratio || if(own_view, '_team', '_opp'), amount, true, true
FROM ({ratios_of_means})
WHERE ratio <> 'pie'
