-- Stats rows matched to the stored-value match-info rows with NULL read as ''
-- or -1 on both sides; one output row per match.
WITH dim_match_info AS (
    SELECT CAST(row_number() OVER (ORDER BY round NULLS FIRST, best_of NULLS FIRST, score NULLS FIRST,
                                            seed NULLS FIRST, entry NULLS FIRST, rank NULLS FIRST) AS BIGINT) AS match_info_tk,
           score, best_of, round, seed, entry, rank
    FROM (SELECT DISTINCT m.score, m.best_of, m.round, s.seed, s.entry, s.rank
          FROM db_player_match_stats s JOIN db_match m ON s.match_fk = m.id)
)
SELECT s.id, mi.match_info_tk
FROM db_player_match_stats s
JOIN db_match m ON s.match_fk = m.id
JOIN dim_match_info mi ON coalesce(mi.score, '') = coalesce(m.score, '') AND coalesce(mi.best_of, -1) = coalesce(m.best_of, -1)
 AND coalesce(mi.round, '') = coalesce(m.round, '') AND coalesce(mi.seed, '') = coalesce(s.seed, '')
 AND coalesce(mi.entry, '') = coalesce(s.entry, '') AND coalesce(mi.rank, -1) = coalesce(s.rank, -1)
