WITH ratios AS (
    SELECT league, game_id, team, regexp_replace(feature, '_l[0-9]+$', '') AS ratio,
           regexp_extract(feature, 'l[0-9]+$') AS span, amount
    FROM form_games JOIN form_states USING (league, team, game_no)
    WHERE is_ratio
)
PIVOT ratios
ON ratio IN (oreb_pct, oreb_pct_opp, dreb_pct, dreb_pct_opp, reb_pct, reb_pct_opp, ts_pct,
             ts_pct_opp, efg_pct, efg_pct_opp, ast_ratio, ast_ratio_opp, tov_pct, tov_pct_opp, pie),
   span IN (l5, l10, l20)
USING any_value(amount)
