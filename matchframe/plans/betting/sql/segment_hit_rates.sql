SELECT model_name,
       coalesce(nullif(concat_ws('+',
           if(grouping(spread_band) = 0, 'spread_band', NULL),
           if(grouping(home_favored) = 0, 'home_favored', NULL),
           if(grouping(bet_home) = 0, 'bet_home', NULL),
           if(grouping(bet_favorite) = 0, 'bet_favorite', NULL),
           if(grouping(home_pred_winner) = 0, 'home_pred_winner', NULL),
           if(grouping(agrees_with_market) = 0, 'agrees_with_market', NULL),
           if(grouping(big_edge) = 0, 'big_edge', NULL)), ''), 'all') AS segment,
       spread_band, home_favored, bet_home, bet_favorite, home_pred_winner, agrees_with_market,
       big_edge, count(*) AS bets, count(ats_won) AS decided, count(*) FILTER (ats_won = 1) AS wins,
       avg(ats_won) AS hit_rate, avg(home_covered) AS home_cover_rate,
       avg(favorite_covered) AS favorite_cover_rate
FROM (SELECT *, (edge_band >= 3)::INT AS big_edge FROM bet_attributes)
GROUP BY model_name, CUBE (spread_band, home_favored, bet_home, bet_favorite, home_pred_winner,
                           agrees_with_market, big_edge)
