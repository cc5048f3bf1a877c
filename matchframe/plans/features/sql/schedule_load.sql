WITH games AS (
    SELECT *, (row_number() OVER in_order)::INT AS game_no,
           (lead(game_date, 1, DATE '2024-04-10') OVER in_order - game_date)::INT AS days_to_next
    FROM team_game_log
    WINDOW in_order AS (PARTITION BY league, team ORDER BY game_date, game_id)
), pasts AS (
    SELECT g.league, g.game_id, g.team, g.game_date, g.game_no, g.days_to_next,
           least(7, min(g.game_date - e.game_date) FILTER (e.season = g.season))::INT AS rest,
           list(g.game_date - e.game_date) AS gaps
    FROM games g
    LEFT JOIN games e ON e.league = g.league AND e.team = g.team AND e.game_no < g.game_no
    GROUP BY g.league, g.game_id, g.team, g.game_date, g.game_no, g.days_to_next
)
SELECT league, game_id, team, game_date, game_no, rest,
       (list_has_all(gaps, [1, 3]) AND NOT list_contains(gaps, 2))::INT AS threein4b2b,
       (list_has_all(gaps, [2, 3]) AND NOT list_contains(gaps, 1))::INT AS threein4,
       len([gap FOR gap IN gaps IF gap BETWEEN 1 AND 4])::INT AS recent_games, days_to_next
FROM pasts
