-- Own minus opposing season form for each of the `appearances`, from the games before it.
WITH pasts AS (
    SELECT a.league, a.fixture, a.season, a.team, a.home_game, count(g.game_id) + 1 AS game_no,
           least(8, min(a.game_date - g.game_date)) AS rest
    FROM appearances a
    LEFT JOIN rated_sides g ON g.league = a.league AND g.team = a.team AND g.season = a.season
                           AND (g.game_date, g.game_id) < (a.game_date, a.game_id)
    GROUP BY a.league, a.fixture, a.season, a.team, a.home_game
), known AS (
    SELECT league, fixture, home_game, name, amount
    FROM (SELECT *, unnest((SELECT list(DISTINCT name) FROM season_states)) AS name FROM pasts)
    LEFT JOIN season_states USING (league, season, team, game_no, name)
    UNION ALL
    SELECT league, fixture, home_game, 'rest', rest FROM pasts
)
SELECT league, fixture, t.home_game, list(t.amount - o.amount ORDER BY name || '_diff') AS diffs
FROM known t JOIN known o USING (league, fixture, name)
WHERE o.home_game <> t.home_game
GROUP BY ALL
