-- The named features of each of the `appearances`, from the games that come before it.
WITH pasts AS (
    SELECT a.league, a.fixture, a.team, a.side, count(g.game_id) + 1 AS game_no,
           least(7, min(a.game_date - g.game_date) FILTER (g.season = a.season)) AS rest,
           list_sort(list(DISTINCT a.game_date - g.game_date)
                     FILTER (a.game_date - g.game_date BETWEEN 1 AND 3)) AS gaps
    FROM appearances a
    LEFT JOIN form_games g ON g.league = a.league AND g.team = a.team
                          AND (g.game_date, g.game_id) < (a.game_date, a.game_id)
    GROUP BY a.league, a.fixture, a.team, a.side
)
SELECT league, fixture, side || '_' || feature AS feature, amount
FROM pasts LEFT JOIN form_states USING (league, team, game_no)
UNION ALL
SELECT league, fixture, side || unnest(['_rest', '_threein4b2b', '_threein4']),
       unnest([rest, coalesce(gaps = [1, 3], false)::INT, coalesce(gaps = [2, 3], false)::INT])
FROM pasts
