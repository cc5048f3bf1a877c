-- Rates `replayed_games` one by one from `starting_ratings`, carrying all of a league's ratings.
WITH RECURSIVE ordered AS MATERIALIZED (
    SELECT *, row_number() OVER in_order AS step,
           coalesce(season <> lag(season) OVER in_order, false) AS new_season
    FROM replayed_games
    WINDOW in_order AS (PARTITION BY home_edge, gap_rule, league ORDER BY game_date, game_id)
), members AS (
    SELECT DISTINCT home_edge, gap_rule, league, unnest([home_team, away_team]) AS team FROM ordered
), replay AS (
    SELECT home_edge, gap_rule, league, 0::BIGINT AS step, list(team ORDER BY team) AS teams,
           list(elo ORDER BY team) AS ratings,
           0::DOUBLE AS home, 0::DOUBLE AS away, 0::DOUBLE AS prob, 0::DOUBLE AS gain
    FROM members LEFT JOIN starting_ratings USING (league, team)
    GROUP BY home_edge, gap_rule, league
    UNION ALL
    SELECT home_edge, gap_rule, league, step, teams,
           [CASE teams[i] WHEN home_team THEN h + moved WHEN away_team THEN a - moved
            ELSE standing[i] END FOR i IN range(1, len(teams) + 1)], h, a, p, moved
    FROM (
        SELECT *, coalesce(standing[list_position(teams, home_team)], 1300) AS h,
               coalesce(standing[list_position(teams, away_team)], 1300) AS a,
               1 / (1 + pow(10, (a - (h + home_edge)) / 400)) AS p,
               if(gap_rule = 'winner' AND home_win = 1, 1, -1) * (h + home_edge - a) AS gap,
               20 * pow(abs(margin) + 3, 0.8) / (7.5 + 0.006 * gap) * (home_win - p) AS moved
        FROM (
            SELECT g.*, teams,
                   if(new_season, [0.75 * one + 0.25 * 1505 FOR one IN ratings], ratings) standing
            FROM replay r
            JOIN ordered g ON g.home_edge = r.home_edge AND g.gap_rule = r.gap_rule
                          AND g.league = r.league AND g.step = r.step + 1
        )
    )
)
SELECT ordered.*, teams, ratings, home AS home_rating_before, away AS away_rating_before,
       home + gain AS home_rating_after, away - gain AS away_rating_after, prob AS home_win_prob,
       round_even((home - away) / 28, 2) AS margin_pred
FROM ordered JOIN replay USING (home_edge, gap_rule, league, step)
