-- Winner and loser names of each database match through one player table.
SELECT m.id, w.name AS winner_name, l.name AS loser_name
FROM db_match m
LEFT JOIN db_player w ON w.id = m.winner_fk
LEFT JOIN db_player l ON l.id = m.loser_fk
