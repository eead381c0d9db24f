-- Fact staging rows from the database: one per stats row with its match,
-- tournament and player; the player's country is optional.
SELECT t.start_date AS date,
       s.player_fk AS player_id,
       CASE WHEN s.player_fk = m.winner_fk THEN m.loser_fk ELSE m.winner_fk END AS opponent_player_id,
       t.id AS tournament_id,
       array_to_string(list_transform(string_split(lower(trim(c.name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS country_name,
       trim(m.score) AS score, m.best_of, trim(m.round) AS round,
       CASE WHEN isfinite(try_cast(trim(s.seed) AS DOUBLE))
             AND try_cast(trim(s.seed) AS DOUBLE) = trunc(try_cast(trim(s.seed) AS DOUBLE))
            THEN CAST(CAST(try_cast(trim(s.seed) AS DOUBLE) AS BIGINT) AS VARCHAR)
            ELSE trim(s.seed) END AS seed,
       trim(s.entry) AS entry, s.rank, s.is_winner, m.match_num,
       s.ace, s.double_fault, s.service_points, s.first_in, s.first_won, s.second_won,
       s.service_games, s.break_points_saved, s.break_points_faced, s.rank_points, m.minutes
FROM db_player_match_stats s
JOIN db_match m ON s.match_fk = m.id
JOIN db_tournament t ON m.tournament_fk = t.id
JOIN db_player p ON s.player_fk = p.id
LEFT JOIN db_country c ON p.country_fk = c.id
