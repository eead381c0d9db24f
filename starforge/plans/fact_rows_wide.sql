-- Fact staging rows from the cleaned batch: a winner row and a loser row per match.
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
