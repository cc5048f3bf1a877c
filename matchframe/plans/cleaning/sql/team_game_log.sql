WITH sides AS (
    SELECT b.*, coalesce(a.team_code, b.team_abbreviation) AS team,
           contains(b.matchup, 'vs')::INT AS home_game,
           count(*) OVER (PARTITION BY b.league, b.game_id) AS side_count
    FROM kept_basic b
    LEFT JOIN team_aliases a ON a.league = b.league AND a.alias_text = b.team_abbreviation
), whole AS (
    SELECT * FROM sides
    WHERE side_count = 2 AND team IS NOT NULL AND matchup IS NOT NULL AND game_date IS NOT NULL
      AND wl IS NOT NULL AND pts IS NOT NULL
)
SELECT t.league, t.game_id, t.team, t.team_id, o.team AS opponent,
       if(t.home_game = 1, t.season, o.season) AS season,
       if(t.home_game = 1, t.game_date, o.game_date) AS game_date,
       t.team || if(t.home_game = 1, ' vs. ', ' @ ') || o.team AS matchup,
       t.home_game, (t.wl = 'W')::INT AS win, t.pts AS team_score, t.pts - o.pts AS point_diff
FROM whole t
JOIN whole o ON o.league = t.league AND o.game_id = t.game_id
            AND o.home_game <> t.home_game AND o.team <> t.team
