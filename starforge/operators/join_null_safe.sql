-- Each database stats row (with its match) and the key of the two-source
-- match-info row equal in all six normalised attributes, NULL matching NULL.
WITH dim_match_info AS (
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
)
SELECT s.id, mi.match_info_tk
FROM db_player_match_stats s
JOIN db_match m ON s.match_fk = m.id
JOIN dim_match_info mi
  ON mi.score IS NOT DISTINCT FROM trim(m.score) AND mi.best_of IS NOT DISTINCT FROM m.best_of
 AND mi.round IS NOT DISTINCT FROM trim(m.round) AND mi.seed IS NOT DISTINCT FROM CASE WHEN isfinite(try_cast(trim(CAST(s.seed AS VARCHAR)) AS DOUBLE)) AND try_cast(trim(CAST(s.seed AS VARCHAR)) AS DOUBLE) = trunc(try_cast(trim(CAST(s.seed AS VARCHAR)) AS DOUBLE)) THEN CAST(CAST(try_cast(trim(CAST(s.seed AS VARCHAR)) AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE trim(CAST(s.seed AS VARCHAR)) END
 AND mi.entry IS NOT DISTINCT FROM trim(s.entry) AND mi.rank IS NOT DISTINCT FROM s.rank
