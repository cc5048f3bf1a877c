SELECT g.league, g.season, count(*) AS games, count(s.home_spread) AS with_spread,
       count(m.home_ml) AS with_moneyline, count(f.game_id) AS with_features,
       avg(((e.home_win_prob > 0.5) = (g.home_win = 1))::INT) AS elo_accuracy,
       avg(((f.features[home_record] >= f.features[away_record]) = (g.home_win = 1))::INT)
           AS form_accuracy,
       avg(((f.home_ml <= f.away_ml) = (g.home_win = 1))::INT) AS market_accuracy,
       avg(abs(g.margin - e.margin_pred)) AS elo_mae,
       avg(abs(g.margin + f.home_spread)) AS market_mae
FROM game_results g
LEFT JOIN spreads_clean s ON (s.league, s.season, s.gm_date, s.home_team, s.away_team)
    = (g.league, g.season, g.game_date, g.home_team, g.away_team)
LEFT JOIN moneylines_clean m ON (m.league, m.season, m.gm_date, m.home_team, m.away_team)
    = (g.league, g.season, g.game_date, g.home_team, g.away_team)
-- By name, win_pct_l20 is the last but one of each side's features.
LEFT JOIN (SELECT *, len(features) - 1 AS home_record, len(features) // 2 - 1 AS away_record
           FROM matchup_features_wide) f ON f.league = g.league AND f.game_id = g.game_id
LEFT JOIN elo_ratings e ON e.league = f.league AND e.game_id = f.game_id
GROUP BY g.league, g.season
