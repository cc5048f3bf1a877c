-- `named_amounts` with one column for each of the 43 statistics.
PIVOT named_amounts ON stat IN (
    fg2m, fg2a, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, stl, blk, tov, pf, pts, plus_minus,
    off_rating, def_rating, net_rating, pace, poss, dist, orbc, drbc, rbc, tchs, sast, ftast,
    passes, cfgm, cfga, ufgm, ufga, dfgm, dfga, pts_2pt_mr, pts_fb, pts_off_tov, pts_paint,
    ast_2pm, ast_3pm, uast_2pm, uast_3pm
) USING any_value(amount)
