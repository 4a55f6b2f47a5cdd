-- Per field and term: document frequency, total term frequency, catalog rows and mean field length.
WITH lens AS (SELECT field, count(*) AS docs, avg(len(toks)) AS avg_len FROM search_docs GROUP BY field),
occ AS (SELECT field, title, volume, unnest(toks) AS term FROM search_docs)
SELECT o.field, o.term, count(DISTINCT (o.title, o.volume)) AS df, count(*) AS tf, l.docs, l.avg_len
FROM occ o JOIN lens l USING (field)
GROUP BY o.field, o.term, l.docs, l.avg_len
