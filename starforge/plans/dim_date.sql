-- Date dimension: distinct tournament start dates of both sources.
WITH dates AS (
    SELECT start_date AS date FROM db_tournament WHERE start_date IS NOT NULL
    UNION
    SELECT CAST(tourney_date AS DATE) FROM match_batch WHERE tourney_date IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY date) AS BIGINT) AS date_tk, date,
       CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(year(date) AS INTEGER) AS year
FROM dates
