-- Country dimension: one row per normalised name, database data first
-- (smallest id), keyed 1..n in name order.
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
