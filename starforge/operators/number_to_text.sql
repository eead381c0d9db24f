-- Distinct stored seeds with their integer text.
SELECT seed, CASE WHEN isfinite(try_cast(trim(CAST(seed AS VARCHAR)) AS DOUBLE)) AND try_cast(trim(CAST(seed AS VARCHAR)) AS DOUBLE) = trunc(try_cast(trim(CAST(seed AS VARCHAR)) AS DOUBLE)) THEN CAST(CAST(try_cast(trim(CAST(seed AS VARCHAR)) AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE trim(CAST(seed AS VARCHAR)) END AS seed_text
FROM (SELECT DISTINCT seed FROM db_player_match_stats WHERE seed IS NOT NULL)
