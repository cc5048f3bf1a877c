WITH known AS (
    SELECT league, game_id, team, name, if(warm, amount, NULL) AS amount,
           ends_with(name, '_opp') AND name <> 'team_covered_opp' AS twin
    FROM rated_sides JOIN season_states USING (league, season, team, game_no)
    WHERE NOT is_ratio
)
SELECT *
FROM (PIVOT (SELECT * FROM known WHERE NOT twin) ON name IN (
          record_team, fg2m_team, fg2a_team, fg3m_team, fg3a_team, ftm_team, fta_team, oreb_team,
          dreb_team, reb_team, ast_team, stl_team, blk_team, tov_team, pf_team, pts_team,
          plus_minus_team, e_off_rating_team, e_def_rating_team, e_net_rating_team, poss_team,
          pie_team, pts_2pt_mr_team, pts_fb_team, pts_off_tov_team, pts_paint_team, ast_2pm_team,
          ast_3pm_team, uast_2pm_team, uast_3pm_team, ats_diff_team, team_covered_opp, wl_pct,
          ats_pct, avg_spread, avg_ml, avg_ats_diff)
      USING any_value(amount) GROUP BY league, game_id, team)
JOIN (SELECT league, game_id, team, list(amount ORDER BY name) AS opp_features
      FROM known WHERE twin GROUP BY ALL) USING (league, game_id, team)
