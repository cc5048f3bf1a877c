-- Every form feature and ratio of a team before its game number `game_no`, up to one past its last.
WITH amounts AS (
    SELECT league, team, game_no, name, amount FROM paced_statistics
    UNION ALL
    SELECT league, team, game_no, unnest(['avg_ats_diff', 'win_pct', 'cover_pct']),
           unnest([ats_diff, win, coalesce(team_covered, 0)])
    FROM form_games
), spans AS (
    SELECT *, unnest([5, 10, 20]) AS span
    FROM (SELECT * FROM amounts
          UNION ALL SELECT league, team, max(game_no) + 1, name, NULL FROM amounts GROUP BY ALL)
), history AS (
    SELECT *, (league, team, name, span) AS series, 1 - 2 / (span + 1) AS decay FROM spans
), states AS (
    SELECT league, team, game_no, span, name,
           CASE WHEN name NOT IN ('win_pct', 'cover_pct') THEN smoothed
                WHEN game_no > span THEN avg(amount) OVER (
                    PARTITION BY series ORDER BY game_no
                    ROWS BETWEEN span PRECEDING AND 1 PRECEDING) END AS amount
    FROM ({weighted_means})
), means AS (
    SELECT struct_pack(league, team, game_no, span) AS point,
           replace(replace(name, '_opp', ''), 'pace', 'tempo') AS stat,
           max(amount) FILTER (NOT ends_with(name, '_opp')) AS own,
           max(amount) FILTER (ends_with(name, '_opp')) AS allowed
    FROM states
    WHERE regexp_full_match(name, '(fg..|ft.|.?reb|ast|stl|blk|tov|pf|pts|pace)(_opp)?')
    GROUP BY ALL
)
SELECT league, team, game_no, name || '_l' || span AS feature, amount, false AS is_ratio FROM states
UNION ALL
SELECT point.league, point.team, point.game_no,
       ratio || if(own_view, '', '_opp') || '_l' || point.span, amount, true
FROM ({ratios_of_means})
WHERE own_view OR ratio <> 'pie'
