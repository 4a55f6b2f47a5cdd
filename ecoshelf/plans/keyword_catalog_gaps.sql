-- Searched terms that no catalog title or volume contains.
WITH vocab AS (SELECT DISTINCT unnest(toks) AS term FROM search_docs),
terms AS (
    SELECT keyword, user_nb, asked_at, unnest(list_distinct(list_transform(regexp_extract_all(regexp_replace(regexp_replace(lower(keyword), '(\p{Nd})\.(\p{Nd})', '\1'||chr(57344)||'\2', 'g'), '(\p{Nd})\.(\p{Nd})', '\1'||chr(57344)||'\2', 'g'), '[\p{L}\p{Nd}'||chr(57344)||']+'), lambda t: replace(t, chr(57344), '.')))) AS term FROM search_queries
)
SELECT term, count(*) AS searches, count(DISTINCT user_nb) AS users, count(DISTINCT keyword) AS keywords,
    max(asked_at) AS last_asked
FROM terms WHERE term NOT IN (SELECT term FROM vocab)
GROUP BY term
