-- Distinct compact dates of the kept rows as calendar dates.
SELECT tourney_date, CAST(strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d') AS DATE) AS start_date
FROM (SELECT DISTINCT tourney_date FROM raw_matches WHERE tourney_level IS DISTINCT FROM 'D')
