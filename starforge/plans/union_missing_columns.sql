-- The player records of both sources: one row per stored player, and the winner
-- and the loser of every batch row, which has no region.
SELECT p.id AS player_id, array_to_string(list_transform(string_split(lower(trim(p.name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS name,
       trim(p.hand) AS hand, p.height,
       array_to_string(list_transform(string_split(lower(trim(c.name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS country_name,
       array_to_string(list_transform(string_split(lower(trim(c.region)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS region
FROM db_player p LEFT JOIN db_country c ON p.country_fk = c.id
UNION ALL
SELECT winner_id, array_to_string(list_transform(string_split(lower(trim(winner_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' '),
       trim(winner_hand), CAST(trunc(winner_ht) AS INTEGER),
       array_to_string(list_transform(string_split(lower(trim(winner_country)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), NULL
FROM match_batch
UNION ALL
SELECT loser_id, array_to_string(list_transform(string_split(lower(trim(loser_name)), ' '), lambda w: upper(w[1]) || w[2:]), ' '),
       trim(loser_hand), CAST(trunc(loser_ht) AS INTEGER),
       array_to_string(list_transform(string_split(lower(trim(loser_country)), ' '), lambda w: upper(w[1]) || w[2:]), ' '), NULL
FROM match_batch
