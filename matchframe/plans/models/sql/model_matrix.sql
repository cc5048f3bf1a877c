WITH wanted AS (
    SELECT list(NOT regexp_full_match(feature, '(pts|plus_minus|net_rating|poss|reb)(_opp)?_l\d+')
                ORDER BY feature) AS flags
    FROM (SELECT feature FROM form_states UNION SELECT unnest(['rest', 'threein4b2b', 'threein4']))
), split_rows AS (
    SELECT league, game_id, if(season < '2021-22', 'train', 'test') AS split_name, season,
           game_date, home_team_score, away_team_score, home_point_diff, home_wl,
           list_where(features, (SELECT flags || flags FROM wanted)) AS features
    FROM matchup_features_wide
)
SELECT * FROM ({standardised})
