-- One row per set of every match; a match without a readable set keeps one row.
WITH staging AS (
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
), parts AS (
    SELECT *, list_filter(regexp_split_to_array(score, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS parts
    FROM staging WHERE is_winner = 1
), marked AS (
    SELECT *, CASE upper(parts[-1]) WHEN 'RET' THEN 'retired' WHEN 'W/O' THEN 'walkover' WHEN 'DEF' THEN 'default' END AS marker FROM parts
), sets AS (
    SELECT *, CASE WHEN marker IS NULL THEN parts ELSE parts[:-2] END AS sets FROM marked
), checked AS (
    SELECT *, coalesce(len(parts) > 0 AND len(list_filter(sets, lambda x: NOT regexp_full_match(x, '[0-9]{1,9}-[0-9]{1,9}(\([0-9]{1,9}\))?'))) = 0, false) AS readable
    FROM sets
), each AS (
    SELECT *, unnest(CASE WHEN readable AND len(sets) > 0 THEN range(1, len(sets) + 1) ELSE [NULL] END) AS set_no FROM checked
)
SELECT tournament_id, match_num, player_id AS winner_id, opponent_player_id AS loser_id,
       CASE WHEN readable THEN coalesce(marker, 'completed') ELSE 'unknown' END AS ending,
       CAST(set_no AS INTEGER) AS set_no,
       try_cast(regexp_extract(sets[set_no], '^([0-9]+)-', 1) AS INTEGER) AS winner_games,
       try_cast(regexp_extract(sets[set_no], '-([0-9]+)', 1) AS INTEGER) AS loser_games,
       try_cast(regexp_extract(sets[set_no], '\(([0-9]+)', 1) AS INTEGER) AS tiebreak_points
FROM each
