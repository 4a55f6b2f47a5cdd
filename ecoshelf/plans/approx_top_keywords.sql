-- The twenty most searched normalised keywords, with exact counts.
WITH counted AS (
    SELECT translate(regexp_replace(keyword, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS keyword
    FROM search_queries
),
c AS (SELECT keyword, count(*) AS est_queries FROM counted WHERE keyword IS NOT NULL AND keyword <> '' GROUP BY keyword)
SELECT keyword, row_number() OVER (ORDER BY est_queries DESC, keyword)::INTEGER AS rank, est_queries
FROM c ORDER BY est_queries DESC, keyword LIMIT 20
