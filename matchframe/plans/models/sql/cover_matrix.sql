WITH names AS (
    SELECT list(name || '_diff' ORDER BY name || '_diff')
           || ['team_rating_i', 'opp_rating_i', 'team_elo_pred', 'elo_mov_pred', 'spread', 'ml']
               AS unsorted
    FROM (SELECT name FROM season_states UNION SELECT 'rest')
), split_rows AS (
    SELECT league, game_id, team, if(season < '2016-17', 'train', 'test') AS split_name, season,
           game_date, home_game, team_covered,
           list_select(
               diffs || [team_rating_i, opp_rating_i, team_elo_pred, elo_mov_pred, spread, ml],
               (SELECT list_grade_up(unsorted) FROM names)) AS features
    FROM matchup_features_diff
    WHERE list_count(diffs) = 83 AND team_covered + spread + ml IS NOT NULL
)
SELECT * FROM ({standardised})
