-- Each batch country name with population and region of its trimmed name, or 0 and 'Unknown'.
WITH names AS (
    SELECT tourney_country AS name FROM match_batch WHERE tourney_country IS NOT NULL
    UNION SELECT winner_country FROM match_batch WHERE winner_country IS NOT NULL
    UNION SELECT loser_country FROM match_batch WHERE loser_country IS NOT NULL
)
SELECT n.name, CAST(coalesce(cs.population, 0) AS BIGINT) AS population, coalesce(cs.region, 'Unknown') AS region
FROM names n LEFT JOIN country_stats cs ON cs.name = trim(n.name)
