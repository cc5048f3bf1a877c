-- Ratios of `means`, which has a row per point in time and statistic with both sides' values.
WITH sides AS (
    SELECT point, own_view, map(list(stat), list(if(own_view, own, allowed))) AS t,
           map(list(stat), list(if(own_view, allowed, own))) AS o
    FROM (SELECT *, unnest([true, false]) AS own_view FROM means)
    GROUP BY ALL
), impacts AS (
    SELECT *, t['fg2a'] + t['fg3a'] AS fga,
           [s['pts'] + s['fg2m'] + s['fg3m'] + s['ftm'] - s['fg2a'] - s['fg3a'] - s['fta']
            + s['dreb'] + s['oreb'] / 2 + s['ast'] + s['stl'] + s['blk'] / 2 - s['pf'] - s['tov']
            FOR s IN [t, o]] AS g
    FROM sides
)
SELECT point, own_view,
       unnest(['oreb_pct', 'dreb_pct', 'reb_pct', 'ts_pct', 'efg_pct', 'ast_ratio', 'tov_pct',
               'pie']) AS ratio,
       unnest([t['oreb'] / nullif(t['oreb'] + o['dreb'], 0),
               t['dreb'] / nullif(t['dreb'] + o['oreb'], 0),
               t['reb'] / nullif(t['reb'] + o['reb'], 0),
               t['pts'] / nullif(2 * fga + 0.44 * t['fta'], 0),
               (t['fg2m'] + 1.5 * t['fg3m']) / nullif(fga, 0),
               100 * t['ast'] / nullif(t['tempo'], 0),
               100 * t['tov'] / nullif(fga + 0.44 * t['fta'] + t['tov'], 0),
               g[1] / nullif(g[1] + g[2], 0)]) AS amount
FROM impacts
