-- Distinct tournament ids of the kept rows as integers without hyphens.
SELECT tourney_id, CAST(replace(tourney_id, '-', '') AS BIGINT) AS tourney_num
FROM (SELECT DISTINCT tourney_id FROM raw_matches WHERE tourney_level IS DISTINCT FROM 'D')
