-- Per tournament of the database's matches: expected and actual facts, and
-- each cause of a difference counted by itself.
WITH per_match AS (
    SELECT m.id, m.tournament_fk, count(s.id) AS stats,
           count(s.id) FILTER (WHERE s.player_fk IN (SELECT id FROM db_player)) AS named
    FROM db_match m LEFT JOIN db_player_match_stats s ON s.match_fk = m.id
    GROUP BY m.id, m.tournament_fk
), facts AS (
    SELECT m.tournament_fk, count(*) AS facts
    FROM db_player_match_stats s
    JOIN db_match m ON s.match_fk = m.id
    JOIN db_tournament t ON m.tournament_fk = t.id
    JOIN db_player p ON s.player_fk = p.id
    GROUP BY m.tournament_fk
), grouped AS (
    SELECT tournament_fk, tournament_fk IS NOT NULL AND EXISTS (SELECT 1 FROM db_tournament t WHERE t.id = tournament_fk) AS found,
           count(*) AS matches, CAST(sum(stats) AS BIGINT) AS stats, CAST(sum(named) AS BIGINT) AS named
    FROM per_match GROUP BY tournament_fk
)
SELECT g.tournament_fk AS tournament_id, found AS tournament_found, matches, 2 * matches AS expected,
       coalesce(f.facts, 0) AS facts, 2 * matches - stats AS n_no_stats,
       CASE WHEN found THEN 0 ELSE stats END AS n_no_tournament,
       CASE WHEN found THEN stats - named ELSE 0 END AS n_no_player
FROM grouped g LEFT JOIN facts f ON f.tournament_fk = g.tournament_fk
