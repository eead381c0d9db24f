-- Database matches numbered densely by (tournament_fk, match_num, id).
SELECT id, CAST(row_number() OVER (ORDER BY tournament_fk NULLS FIRST, match_num NULLS FIRST, id NULLS FIRST) AS BIGINT) AS seq
FROM db_match
