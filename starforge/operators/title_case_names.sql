-- Distinct player names with their trimmed, title-cased form.
WITH names AS (
    SELECT winner_name AS name FROM raw_matches WHERE winner_name IS NOT NULL
    UNION SELECT loser_name FROM raw_matches WHERE loser_name IS NOT NULL
)
SELECT name, array_to_string(list_transform(string_split(lower(trim(name)), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS normalized FROM names
