SELECT league, game_id, team_id, ingest_seq, season, season_type, team_abbreviation, game_date,
       matchup, wl, pts, plus_minus
FROM kept_basic
