WITH appearances AS (
    SELECT *, '' AS game_id, unnest([1, 0]) AS home_game, unnest([home_team, away_team]) AS team,
           unnest([home_spread, away_spread]) AS spread, unnest([home_moneyline, away_moneyline]) ml
    FROM slate_fixtures
), standings AS (
    SELECT f.league, fixture,
           [coalesce(if(e.season = f.season, r, 0.75 * r + 0.25 * 1505), 1300) FOR r IN
            [e.ratings[list_position(e.teams, t)] FOR t IN [f.home_team, f.away_team]]] AS pair,
           1 / (1 + pow(10, (pair[2] - (pair[1] + 69)) / 400)) AS home_prob
    FROM slate_fixtures f
    LEFT JOIN rated_game_ratings e ON e.league = f.league AND e.game_date < f.game_date
    QUALIFY row_number() OVER (PARTITION BY f.league, fixture ORDER BY e.step DESC) = 1
)
SELECT league, game_date, home_team, away_team, home_game, season, diffs,
       pair[2 - home_game] AS team_rating_i, pair[1 + home_game] AS opp_rating_i,
       if(home_game = 1, home_prob, 1 - home_prob) AS team_elo_pred,
       round_even((team_rating_i - opp_rating_i) / 28, 2) AS elo_mov_pred, spread, ml
FROM appearances
JOIN ({side_differences}) USING (league, fixture, home_game)
JOIN standings USING (league, fixture)
