-- Per surrogate key column of the fact: rows where the lookup found nothing.
WITH dim_player AS (
    WITH candidates AS (
        SELECT p.id AS player_id, array_to_string(list_transform(string_split(lower(trim(p.name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS name, trim(p.hand) AS hand, p.height,
               array_to_string(list_transform(string_split(lower(trim(c.name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS country_name, array_to_string(list_transform(string_split(lower(trim(c.region)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS region, 0 AS src, 0 AS role, NULL AS b_tourney_id, NULL AS b_match_num, NULL AS b_winner_id, NULL AS b_loser_id, NULL AS b_tourney_country, NULL AS b_tourney_city, NULL AS b_tourney_name, NULL AS b_surface, NULL AS b_draw_size, NULL AS b_tourney_level, NULL AS b_tourney_date, NULL AS b_winner_country, NULL AS b_winner_seed, NULL AS b_winner_entry, NULL AS b_winner_name, NULL AS b_winner_hand, NULL AS b_winner_ht, NULL AS b_loser_country, NULL AS b_loser_seed, NULL AS b_loser_entry, NULL AS b_loser_name, NULL AS b_loser_hand, NULL AS b_loser_ht, NULL AS b_score, NULL AS b_best_of, NULL AS b_round, NULL AS b_minutes, NULL AS b_w_ace, NULL AS b_w_df, NULL AS b_w_svpt, NULL AS b_w_1stIn, NULL AS b_w_1stWon, NULL AS b_w_2ndWon, NULL AS b_w_SvGms, NULL AS b_w_bpSaved, NULL AS b_w_bpFaced, NULL AS b_l_ace, NULL AS b_l_df, NULL AS b_l_svpt, NULL AS b_l_1stIn, NULL AS b_l_1stWon, NULL AS b_l_2ndWon, NULL AS b_l_SvGms, NULL AS b_l_bpSaved, NULL AS b_l_bpFaced, NULL AS b_winner_rank, NULL AS b_winner_rank_points, NULL AS b_loser_rank, NULL AS b_loser_rank_points
        FROM db_player p LEFT JOIN db_country c ON p.country_fk = c.id
        UNION ALL
        SELECT winner_id, array_to_string(list_transform(string_split(lower(trim(winner_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), trim(winner_hand), CAST(trunc(winner_ht) AS INTEGER),
               array_to_string(list_transform(string_split(lower(trim(winner_country)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), NULL, 1, 0, tourney_id AS b_tourney_id, match_num AS b_match_num, winner_id AS b_winner_id, loser_id AS b_loser_id, tourney_country AS b_tourney_country, tourney_city AS b_tourney_city, tourney_name AS b_tourney_name, surface AS b_surface, draw_size AS b_draw_size, tourney_level AS b_tourney_level, tourney_date AS b_tourney_date, winner_country AS b_winner_country, winner_seed AS b_winner_seed, winner_entry AS b_winner_entry, winner_name AS b_winner_name, winner_hand AS b_winner_hand, winner_ht AS b_winner_ht, loser_country AS b_loser_country, loser_seed AS b_loser_seed, loser_entry AS b_loser_entry, loser_name AS b_loser_name, loser_hand AS b_loser_hand, loser_ht AS b_loser_ht, score AS b_score, best_of AS b_best_of, round AS b_round, minutes AS b_minutes, w_ace AS b_w_ace, w_df AS b_w_df, w_svpt AS b_w_svpt, w_1stIn AS b_w_1stIn, w_1stWon AS b_w_1stWon, w_2ndWon AS b_w_2ndWon, w_SvGms AS b_w_SvGms, w_bpSaved AS b_w_bpSaved, w_bpFaced AS b_w_bpFaced, l_ace AS b_l_ace, l_df AS b_l_df, l_svpt AS b_l_svpt, l_1stIn AS b_l_1stIn, l_1stWon AS b_l_1stWon, l_2ndWon AS b_l_2ndWon, l_SvGms AS b_l_SvGms, l_bpSaved AS b_l_bpSaved, l_bpFaced AS b_l_bpFaced, winner_rank AS b_winner_rank, winner_rank_points AS b_winner_rank_points, loser_rank AS b_loser_rank, loser_rank_points AS b_loser_rank_points
        FROM match_batch
        UNION ALL
        SELECT loser_id, array_to_string(list_transform(string_split(lower(trim(loser_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), trim(loser_hand), CAST(trunc(loser_ht) AS INTEGER),
               array_to_string(list_transform(string_split(lower(trim(loser_country)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), NULL, 1, 1, tourney_id AS b_tourney_id, match_num AS b_match_num, winner_id AS b_winner_id, loser_id AS b_loser_id, tourney_country AS b_tourney_country, tourney_city AS b_tourney_city, tourney_name AS b_tourney_name, surface AS b_surface, draw_size AS b_draw_size, tourney_level AS b_tourney_level, tourney_date AS b_tourney_date, winner_country AS b_winner_country, winner_seed AS b_winner_seed, winner_entry AS b_winner_entry, winner_name AS b_winner_name, winner_hand AS b_winner_hand, winner_ht AS b_winner_ht, loser_country AS b_loser_country, loser_seed AS b_loser_seed, loser_entry AS b_loser_entry, loser_name AS b_loser_name, loser_hand AS b_loser_hand, loser_ht AS b_loser_ht, score AS b_score, best_of AS b_best_of, round AS b_round, minutes AS b_minutes, w_ace AS b_w_ace, w_df AS b_w_df, w_svpt AS b_w_svpt, w_1stIn AS b_w_1stIn, w_1stWon AS b_w_1stWon, w_2ndWon AS b_w_2ndWon, w_SvGms AS b_w_SvGms, w_bpSaved AS b_w_bpSaved, w_bpFaced AS b_w_bpFaced, l_ace AS b_l_ace, l_df AS b_l_df, l_svpt AS b_l_svpt, l_1stIn AS b_l_1stIn, l_1stWon AS b_l_1stWon, l_2ndWon AS b_l_2ndWon, l_SvGms AS b_l_SvGms, l_bpSaved AS b_l_bpSaved, l_bpFaced AS b_l_bpFaced, winner_rank AS b_winner_rank, winner_rank_points AS b_winner_rank_points, loser_rank AS b_loser_rank, loser_rank_points AS b_loser_rank_points
        FROM match_batch
    ), picked AS (
        SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY src, role, b_tourney_id, b_match_num, b_winner_id, b_loser_id, b_tourney_country, b_tourney_city, b_tourney_name, b_surface, b_draw_size, b_tourney_level, b_tourney_date, b_winner_country, b_winner_seed, b_winner_entry, b_winner_name, b_winner_hand, b_winner_ht, b_loser_country, b_loser_seed, b_loser_entry, b_loser_name, b_loser_hand, b_loser_ht, b_score, b_best_of, b_round, b_minutes, b_w_ace, b_w_df, b_w_svpt, b_w_1stIn, b_w_1stWon, b_w_2ndWon, b_w_SvGms, b_w_bpSaved, b_w_bpFaced, b_l_ace, b_l_df, b_l_svpt, b_l_1stIn, b_l_1stWon, b_l_2ndWon, b_l_SvGms, b_l_bpSaved, b_l_bpFaced, b_winner_rank, b_winner_rank_points, b_loser_rank, b_loser_rank_points) AS rn
        FROM candidates WHERE player_id IS NOT NULL AND name IS NOT NULL
    )
    SELECT CAST(row_number() OVER (ORDER BY player_id, name) AS BIGINT) AS player_tk,
           player_id, name, hand, height, country_name, region
    FROM picked WHERE rn = 1
), dim_tournament AS (
    WITH candidates AS (
        SELECT t.id AS tournament_id, array_to_string(list_transform(string_split(lower(trim(t.name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS name, array_to_string(list_transform(string_split(lower(trim(t.surface)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS surface, t.draw_size,
               trim(t.level) AS level, array_to_string(list_transform(string_split(lower(trim(t.city)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city, array_to_string(list_transform(string_split(lower(trim(c.name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS country_name,
               array_to_string(list_transform(string_split(lower(trim(c.region)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS region, 0 AS src, NULL AS b_tourney_id, NULL AS b_match_num, NULL AS b_winner_id, NULL AS b_loser_id, NULL AS b_tourney_country, NULL AS b_tourney_city, NULL AS b_tourney_name, NULL AS b_surface, NULL AS b_draw_size, NULL AS b_tourney_level, NULL AS b_tourney_date, NULL AS b_winner_country, NULL AS b_winner_seed, NULL AS b_winner_entry, NULL AS b_winner_name, NULL AS b_winner_hand, NULL AS b_winner_ht, NULL AS b_loser_country, NULL AS b_loser_seed, NULL AS b_loser_entry, NULL AS b_loser_name, NULL AS b_loser_hand, NULL AS b_loser_ht, NULL AS b_score, NULL AS b_best_of, NULL AS b_round, NULL AS b_minutes, NULL AS b_w_ace, NULL AS b_w_df, NULL AS b_w_svpt, NULL AS b_w_1stIn, NULL AS b_w_1stWon, NULL AS b_w_2ndWon, NULL AS b_w_SvGms, NULL AS b_w_bpSaved, NULL AS b_w_bpFaced, NULL AS b_l_ace, NULL AS b_l_df, NULL AS b_l_svpt, NULL AS b_l_1stIn, NULL AS b_l_1stWon, NULL AS b_l_2ndWon, NULL AS b_l_SvGms, NULL AS b_l_bpSaved, NULL AS b_l_bpFaced, NULL AS b_winner_rank, NULL AS b_winner_rank_points, NULL AS b_loser_rank, NULL AS b_loser_rank_points
        FROM db_tournament t LEFT JOIN db_country c ON t.country_fk = c.id
        UNION ALL
        SELECT tourney_id, array_to_string(list_transform(string_split(lower(trim(tourney_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), array_to_string(list_transform(string_split(lower(trim(surface)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), draw_size, trim(tourney_level),
               array_to_string(list_transform(string_split(lower(trim(tourney_city)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), array_to_string(list_transform(string_split(lower(trim(tourney_country)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), NULL, 1, tourney_id AS b_tourney_id, match_num AS b_match_num, winner_id AS b_winner_id, loser_id AS b_loser_id, tourney_country AS b_tourney_country, tourney_city AS b_tourney_city, tourney_name AS b_tourney_name, surface AS b_surface, draw_size AS b_draw_size, tourney_level AS b_tourney_level, tourney_date AS b_tourney_date, winner_country AS b_winner_country, winner_seed AS b_winner_seed, winner_entry AS b_winner_entry, winner_name AS b_winner_name, winner_hand AS b_winner_hand, winner_ht AS b_winner_ht, loser_country AS b_loser_country, loser_seed AS b_loser_seed, loser_entry AS b_loser_entry, loser_name AS b_loser_name, loser_hand AS b_loser_hand, loser_ht AS b_loser_ht, score AS b_score, best_of AS b_best_of, round AS b_round, minutes AS b_minutes, w_ace AS b_w_ace, w_df AS b_w_df, w_svpt AS b_w_svpt, w_1stIn AS b_w_1stIn, w_1stWon AS b_w_1stWon, w_2ndWon AS b_w_2ndWon, w_SvGms AS b_w_SvGms, w_bpSaved AS b_w_bpSaved, w_bpFaced AS b_w_bpFaced, l_ace AS b_l_ace, l_df AS b_l_df, l_svpt AS b_l_svpt, l_1stIn AS b_l_1stIn, l_1stWon AS b_l_1stWon, l_2ndWon AS b_l_2ndWon, l_SvGms AS b_l_SvGms, l_bpSaved AS b_l_bpSaved, l_bpFaced AS b_l_bpFaced, winner_rank AS b_winner_rank, winner_rank_points AS b_winner_rank_points, loser_rank AS b_loser_rank, loser_rank_points AS b_loser_rank_points
        FROM match_batch
    ), picked AS (
        SELECT *, row_number() OVER (PARTITION BY tournament_id ORDER BY src, b_tourney_id, b_match_num, b_winner_id, b_loser_id, b_tourney_country, b_tourney_city, b_tourney_name, b_surface, b_draw_size, b_tourney_level, b_tourney_date, b_winner_country, b_winner_seed, b_winner_entry, b_winner_name, b_winner_hand, b_winner_ht, b_loser_country, b_loser_seed, b_loser_entry, b_loser_name, b_loser_hand, b_loser_ht, b_score, b_best_of, b_round, b_minutes, b_w_ace, b_w_df, b_w_svpt, b_w_1stIn, b_w_1stWon, b_w_2ndWon, b_w_SvGms, b_w_bpSaved, b_w_bpFaced, b_l_ace, b_l_df, b_l_svpt, b_l_1stIn, b_l_1stWon, b_l_2ndWon, b_l_SvGms, b_l_bpSaved, b_l_bpFaced, b_winner_rank, b_winner_rank_points, b_loser_rank, b_loser_rank_points) AS rn
        FROM candidates WHERE tournament_id IS NOT NULL AND name IS NOT NULL
    )
    SELECT CAST(row_number() OVER (ORDER BY tournament_id, name) AS BIGINT) AS tournament_tk,
           tournament_id, name, surface, draw_size, level, city, country_name, region
    FROM picked WHERE rn = 1
), dim_country AS (
    WITH candidates AS (
        SELECT id AS country_id, array_to_string(list_transform(string_split(lower(trim(name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS name, population, array_to_string(list_transform(string_split(lower(trim(region)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS region, 0 AS src
        FROM db_country
        UNION ALL
        SELECT NULL, array_to_string(list_transform(string_split(lower(trim(x)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), NULL, NULL, 1
        FROM (SELECT tourney_country AS x FROM match_batch
              UNION ALL SELECT winner_country FROM match_batch
              UNION ALL SELECT loser_country FROM match_batch)
    ), picked AS (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY src, country_id NULLS FIRST,
                                     population NULLS FIRST, region NULLS FIRST) AS rn
        FROM candidates WHERE name IS NOT NULL
    )
    SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS country_tk, country_id, name, population, region
    FROM picked WHERE rn = 1
), dim_date AS (
    WITH dates AS (
        SELECT start_date AS date FROM db_tournament WHERE start_date IS NOT NULL
        UNION
        SELECT CAST(tourney_date AS DATE) FROM match_batch WHERE tourney_date IS NOT NULL
    )
    SELECT CAST(row_number() OVER (ORDER BY date) AS BIGINT) AS date_tk, date,
           CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
           CAST(quarter(date) AS INTEGER) AS quarter, CAST(year(date) AS INTEGER) AS year
    FROM dates
), dim_match_info AS (
    WITH combos AS (
        SELECT trim(m.score) AS score, m.best_of, trim(m.round) AS round, CASE WHEN isfinite(try_cast(trim(CAST(s.seed AS VARCHAR)) AS DOUBLE)) AND try_cast(trim(CAST(s.seed AS VARCHAR)) AS DOUBLE) = trunc(try_cast(trim(CAST(s.seed AS VARCHAR)) AS DOUBLE)) THEN CAST(CAST(try_cast(trim(CAST(s.seed AS VARCHAR)) AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE trim(CAST(s.seed AS VARCHAR)) END AS seed,
               trim(s.entry) AS entry, s.rank
        FROM db_player_match_stats s JOIN db_match m ON s.match_fk = m.id
        UNION
        SELECT trim(score), best_of, trim(round), CASE WHEN isfinite(try_cast(trim(CAST(winner_seed AS VARCHAR)) AS DOUBLE)) AND try_cast(trim(CAST(winner_seed AS VARCHAR)) AS DOUBLE) = trunc(try_cast(trim(CAST(winner_seed AS VARCHAR)) AS DOUBLE)) THEN CAST(CAST(try_cast(trim(CAST(winner_seed AS VARCHAR)) AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE trim(CAST(winner_seed AS VARCHAR)) END, trim(winner_entry),
               CAST(trunc(winner_rank) AS INTEGER)
        FROM match_batch
        UNION
        SELECT trim(score), best_of, trim(round), CASE WHEN isfinite(try_cast(trim(CAST(loser_seed AS VARCHAR)) AS DOUBLE)) AND try_cast(trim(CAST(loser_seed AS VARCHAR)) AS DOUBLE) = trunc(try_cast(trim(CAST(loser_seed AS VARCHAR)) AS DOUBLE)) THEN CAST(CAST(try_cast(trim(CAST(loser_seed AS VARCHAR)) AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE trim(CAST(loser_seed AS VARCHAR)) END, trim(loser_entry),
               CAST(trunc(loser_rank) AS INTEGER)
        FROM match_batch
    )
    SELECT CAST(row_number() OVER (ORDER BY round NULLS FIRST, best_of NULLS FIRST, score NULLS FIRST,
                                            seed NULLS FIRST, entry NULLS FIRST, rank NULLS FIRST) AS BIGINT) AS match_info_tk,
           score, best_of, round, seed, entry, rank
    FROM combos
), staging AS (
    SELECT * FROM (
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
    ) UNION ALL SELECT * FROM (
    WITH sides AS (
        SELECT b.*, 1 AS is_winner FROM match_batch b
        UNION ALL
        SELECT b.*, 0 AS is_winner FROM match_batch b
    )
    SELECT CAST(tourney_date AS DATE) AS date,
           CASE WHEN is_winner = 1 THEN winner_id ELSE loser_id END AS player_id,
           CASE WHEN is_winner = 1 THEN loser_id ELSE winner_id END AS opponent_player_id,
           tourney_id AS tournament_id,
           array_to_string(list_transform(string_split(lower(trim(CASE WHEN is_winner = 1 THEN winner_country ELSE loser_country END)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS country_name,
           trim(score) AS score, best_of, trim(round) AS round,
           CASE WHEN isfinite(CASE WHEN is_winner = 1 THEN winner_seed ELSE loser_seed END)
                 AND (CASE WHEN is_winner = 1 THEN winner_seed ELSE loser_seed END) = trunc(CASE WHEN is_winner = 1 THEN winner_seed ELSE loser_seed END)
                THEN CAST(CAST(CASE WHEN is_winner = 1 THEN winner_seed ELSE loser_seed END AS BIGINT) AS VARCHAR)
                ELSE trim(CAST(CASE WHEN is_winner = 1 THEN winner_seed ELSE loser_seed END AS VARCHAR)) END AS seed,
           trim(CASE WHEN is_winner = 1 THEN winner_entry ELSE loser_entry END) AS entry,
           CAST(trunc(CASE WHEN is_winner = 1 THEN winner_rank ELSE loser_rank END) AS INTEGER) AS rank,
           is_winner, match_num,
           CAST(trunc(CASE WHEN is_winner = 1 THEN w_ace ELSE l_ace END) AS INTEGER) AS ace,
           CAST(trunc(CASE WHEN is_winner = 1 THEN w_df ELSE l_df END) AS INTEGER) AS double_fault,
           CAST(trunc(CASE WHEN is_winner = 1 THEN w_svpt ELSE l_svpt END) AS INTEGER) AS service_points,
           CAST(trunc(CASE WHEN is_winner = 1 THEN w_1stIn ELSE l_1stIn END) AS INTEGER) AS first_in,
           CAST(trunc(CASE WHEN is_winner = 1 THEN w_1stWon ELSE l_1stWon END) AS INTEGER) AS first_won,
           CAST(trunc(CASE WHEN is_winner = 1 THEN w_2ndWon ELSE l_2ndWon END) AS INTEGER) AS second_won,
           CAST(trunc(CASE WHEN is_winner = 1 THEN w_SvGms ELSE l_SvGms END) AS INTEGER) AS service_games,
           CAST(trunc(CASE WHEN is_winner = 1 THEN w_bpSaved ELSE l_bpSaved END) AS INTEGER) AS break_points_saved,
           CAST(trunc(CASE WHEN is_winner = 1 THEN w_bpFaced ELSE l_bpFaced END) AS INTEGER) AS break_points_faced,
           CAST(trunc(CASE WHEN is_winner = 1 THEN winner_rank_points ELSE loser_rank_points END) AS INTEGER) AS rank_points,
           CAST(trunc(minutes) AS INTEGER) AS minutes
    FROM sides
    )
), keyed AS (
    SELECT d.date_tk, p.player_tk, o.player_tk AS opponent_player_tk, t.tournament_tk, c.country_tk,
           mi.match_info_tk, s.is_winner, s.match_num, s.ace, s.double_fault, s.service_points, s.first_in, s.first_won, s.second_won, s.service_games, s.break_points_saved, s.break_points_faced, s.rank_points, s.minutes
    FROM staging s
    LEFT JOIN dim_date d ON d.date = s.date
    LEFT JOIN dim_player p ON p.player_id = s.player_id
    LEFT JOIN dim_player o ON o.player_id = s.opponent_player_id
    LEFT JOIN dim_tournament t ON t.tournament_id = s.tournament_id
    LEFT JOIN dim_country c ON c.name = s.country_name
    LEFT JOIN dim_match_info mi ON mi.score IS NOT DISTINCT FROM s.score AND mi.best_of IS NOT DISTINCT FROM s.best_of
         AND mi.round IS NOT DISTINCT FROM s.round AND mi.seed IS NOT DISTINCT FROM s.seed
         AND mi.entry IS NOT DISTINCT FROM s.entry AND mi.rank IS NOT DISTINCT FROM s.rank
), fact_player_match AS (
    SELECT CAST(row_number() OVER (ORDER BY date_tk NULLS FIRST, tournament_tk NULLS FIRST, match_num NULLS FIRST, player_tk NULLS FIRST, opponent_player_tk NULLS FIRST, country_tk NULLS FIRST, match_info_tk NULLS FIRST, is_winner NULLS FIRST, ace NULLS FIRST, double_fault NULLS FIRST, service_points NULLS FIRST, first_in NULLS FIRST, first_won NULLS FIRST, second_won NULLS FIRST, service_games NULLS FIRST, break_points_saved NULLS FIRST, break_points_faced NULLS FIRST, rank_points NULLS FIRST, minutes NULLS FIRST) AS BIGINT) AS fact_player_match_tk,
           date_tk, player_tk, opponent_player_tk, tournament_tk, country_tk, match_info_tk, is_winner, match_num, ace, double_fault, service_points, first_in, first_won, second_won, service_games, break_points_saved, break_points_faced, rank_points, minutes
    FROM keyed
)
SELECT k.key_column, k.n_null, (SELECT count(*) FROM fact_player_match) AS n_rows
FROM (
    SELECT 'date_tk' AS key_column, count(*) FILTER (WHERE date_tk IS NULL) AS n_null FROM fact_player_match
    UNION ALL SELECT 'player_tk', count(*) FILTER (WHERE player_tk IS NULL) FROM fact_player_match
    UNION ALL SELECT 'opponent_player_tk', count(*) FILTER (WHERE opponent_player_tk IS NULL) FROM fact_player_match
    UNION ALL SELECT 'tournament_tk', count(*) FILTER (WHERE tournament_tk IS NULL) FROM fact_player_match
    UNION ALL SELECT 'country_tk', count(*) FILTER (WHERE country_tk IS NULL) FROM fact_player_match
    UNION ALL SELECT 'match_info_tk', count(*) FILTER (WHERE match_info_tk IS NULL) FROM fact_player_match
) k
