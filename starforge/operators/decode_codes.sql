-- Both players' country codes replaced by country names.
SELECT r.tourney_id, r.match_num, r.winner_id, r.loser_id, w.country AS winner_country, l.country AS loser_country
FROM raw_matches r
LEFT JOIN ioc_countries w ON w.ioc = r.winner_ioc
LEFT JOIN ioc_countries l ON l.ioc = r.loser_ioc
