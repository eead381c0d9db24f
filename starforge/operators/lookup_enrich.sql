-- Host city and country by exact tournament name.
SELECT r.tourney_id, r.match_num, r.winner_id, r.loser_id, r.tourney_name, v.tourney_city, v.tourney_country
FROM raw_matches r LEFT JOIN venue_lookup v ON v.tourney_name = r.tourney_name
