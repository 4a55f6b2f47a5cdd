-- Searches and users per day and normalised keyword, with the share of the day's counted searches.
WITH counted AS (
    SELECT CAST(asked_at AS DATE) AS day, user_nb,
        translate(regexp_replace(keyword, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS keyword
    FROM search_queries
),
kept AS (SELECT * FROM counted WHERE keyword IS NOT NULL AND keyword <> '')
SELECT day, keyword, count(*) AS queries, count(DISTINCT user_nb) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM kept GROUP BY day, keyword
