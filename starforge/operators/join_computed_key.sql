-- Each stats row's opponent through a computed key, with the opponent's name.
SELECT s.id, CASE WHEN s.player_fk = m.winner_fk THEN m.loser_fk ELSE m.winner_fk END AS opponent_id,
       p.name AS opponent_name
FROM db_player_match_stats s
JOIN db_match m ON s.match_fk = m.id
JOIN db_player p ON p.id = CASE WHEN s.player_fk = m.winner_fk THEN m.loser_fk ELSE m.winner_fk END
