-- The 30 best catalog rows per logged query under BM25 (k1 1.2, b 0.75), the better of title and volume.
WITH n AS (SELECT count(*) AS n FROM catalog),
lens AS (SELECT field, avg(len(toks)) AS avg_len FROM search_docs GROUP BY field),
post AS (
    SELECT field, title, volume, id, l AS len, term, count(*) AS tf
    FROM (SELECT field, title, volume, id, len(toks) AS l, unnest(toks) AS term FROM search_docs)
    GROUP BY ALL
),
dfs AS (SELECT field, term, count(*) AS df FROM post GROUP BY ALL),
q AS (SELECT query_id, list_distinct(list_transform(regexp_extract_all(regexp_replace(regexp_replace(lower(keyword), '(\p{Nd})\.(\p{Nd})', '\1'||chr(57344)||'\2', 'g'), '(\p{Nd})\.(\p{Nd})', '\1'||chr(57344)||'\2', 'g'), '[\p{L}\p{Nd}'||chr(57344)||']+'), lambda t: replace(t, chr(57344), '.'))) AS terms FROM search_queries),
qt AS (SELECT query_id, unnest(terms) AS term FROM q WHERE len(terms) > 0),
sc AS (
    SELECT qt.query_id, p.title, p.volume, p.id, p.field,
        sum(ln(1 + (n.n - d.df + 0.5) / (d.df + 0.5)) * p.tf * 2.2 / (p.tf + 1.2 * (0.25 + 0.75 * p.len / l.avg_len))) AS s
    FROM qt JOIN post p USING (term) JOIN dfs d USING (field, term) JOIN lens l USING (field) CROSS JOIN n
    GROUP BY ALL
),
best AS (SELECT query_id, title, volume, id, max(s) AS score FROM sc GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, title, volume) AS rank FROM best
)
SELECT query_id, rank::INTEGER AS rank, title, volume, id, score FROM ranked WHERE rank <= 30
