-- Distinct tournament editions of the raw file, NULL equal to NULL.
SELECT DISTINCT tourney_id, tourney_name, surface, draw_size, tourney_level, tourney_date FROM raw_matches
