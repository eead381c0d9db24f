-- Raw rows whose level is not exactly 'D'; a missing level is kept.
SELECT * FROM raw_matches WHERE tourney_level IS DISTINCT FROM 'D'
