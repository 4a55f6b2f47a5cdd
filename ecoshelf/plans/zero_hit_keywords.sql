-- Stored keywords with tokens that match no catalog row.
WITH vocab AS (SELECT DISTINCT unnest(toks) AS term FROM search_docs),
kw AS (
    SELECT keyword, count(*) AS queries, count(DISTINCT user_nb) AS users, max(asked_at) AS last_asked
    FROM search_queries WHERE keyword IS NOT NULL GROUP BY keyword
),
kt AS (SELECT keyword, unnest(list_transform(regexp_extract_all(regexp_replace(regexp_replace(lower(keyword), '(\p{Nd})\.(\p{Nd})', '\1'||chr(57344)||'\2', 'g'), '(\p{Nd})\.(\p{Nd})', '\1'||chr(57344)||'\2', 'g'), '[\p{L}\p{Nd}'||chr(57344)||']+'), lambda t: replace(t, chr(57344), '.'))) AS term FROM kw)
SELECT kw.* FROM kw
WHERE keyword IN (SELECT keyword FROM kt)
  AND keyword NOT IN (SELECT keyword FROM kt WHERE term IN (SELECT term FROM vocab))
