-- One row per team, complete game and statistic: the 43 own ones and the 43 of the opponent.
WITH whole AS (
    SELECT league, game_id, team, season, game_date, pace AS tempo,
           COLUMNS(* EXCLUDE (league, game_id, team, season, game_date, complete))::DOUBLE
    FROM team_game_stats
    QUALIFY bool_and(complete) OVER (PARTITION BY league, game_id)
), own AS (
    SELECT league, game_id, team, season, game_date, stat,
           if(stat IN ('plus_minus', 'off_rating', 'def_rating', 'net_rating', 'pace', 'poss',
                       'dist'), amount, 100 * amount / nullif(tempo, 0)) AS amount
    FROM whole UNPIVOT INCLUDE NULLS (
        amount FOR stat IN (COLUMNS(* EXCLUDE (league, game_id, team, season, game_date, tempo))))
), both_views AS (
    SELECT *, stat AS name FROM own
    UNION ALL
    SELECT t.* REPLACE (o.amount AS amount), t.stat || '_opp'
    FROM own t JOIN own o USING (league, game_id, stat) WHERE o.team <> t.team
)
SELECT *, row_number() OVER (PARTITION BY league, team, name ORDER BY game_date, game_id) AS game_no
FROM both_views
