WITH appearances AS (
    SELECT *, '' AS game_id, unnest(['home', 'away']) AS side, unnest([home_team, away_team]) team
    FROM slate_fixtures
), model_features AS (
    SELECT unnest(['home_', 'away_']) || feature AS feature
    FROM (SELECT feature FROM form_states UNION SELECT unnest(['rest', 'threein4b2b', 'threein4']))
    WHERE NOT regexp_full_match(feature, '(pts|plus_minus|net_rating|poss|reb)(_opp)?_l[0-9]+')
)
SELECT league, game_date, home_team, away_team, season, home_team || ' vs. ' || away_team matchup,
       list(amount ORDER BY feature) AS features
FROM (SELECT *, unnest((SELECT list(feature) FROM model_features)) AS feature FROM slate_fixtures)
LEFT JOIN ({side_features}) USING (league, fixture, feature)
GROUP BY ALL
