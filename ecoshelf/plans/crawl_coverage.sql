-- Per shop and crawl day: pages, failed pages, cards, sold-out and kept cards against the advertised total.
WITH html_cards AS (
    SELECT page_id, len(regexp_extract_all(body, '(?s)<li class="prod_item">.*?</li>')) AS cards, 0 AS sold_out
    FROM shop_pages WHERE source = 'naver' AND body IS NOT NULL
    UNION ALL
    SELECT page_id, len(cs), len(list_filter(cs, lambda c: contains(c, 'class="soldout"')))
    FROM (SELECT page_id, regexp_extract_all(body, '(?s)<li class="unit">.*?</li>') AS cs
          FROM shop_pages WHERE source = 'ssg' AND body IS NOT NULL)
),
json_cards AS (
    SELECT page_id, json_array_length(try_cast(body AS JSON), '$.data') AS cards, 0 AS sold_out
    FROM shop_pages WHERE source = 'kurly' AND json_type(try_cast(body AS JSON), '$.data') = 'ARRAY'
),
per_page AS (
    SELECT p.source, CAST(p.fetched_at AS DATE) AS crawl_day, coalesce(c.cards, 0) AS cards,
        coalesce(c.sold_out, 0) AS sold_out,
        CASE WHEN p.source = 'naver'
             THEN TRY_CAST(replace(nullif(regexp_extract(p.body, 'class="result_total"[^>]*>[^<]*<em>([0-9,]+)</em>', 1), ''), ',', '') AS BIGINT)
             WHEN p.source = 'kurly' THEN TRY_CAST(json_extract(try_cast(p.body AS JSON), '$.meta.pagination.total') AS BIGINT)
        END AS advertised,
        CASE WHEN p.source = 'ssg'
             THEN TRY_CAST(nullif(regexp_extract(p.body, '<a[^>]*class="last"[^>]*data-page="([0-9]+)"', 1), '') AS BIGINT)
        END AS last_page,
        nullif(regexp_extract(p.url, '.*[?&]page=([^&#]*)', 1), '') AS page_no
    FROM shop_pages p LEFT JOIN (SELECT * FROM html_cards UNION ALL SELECT * FROM json_cards) c USING (page_id)
)
SELECT source, crawl_day, count(*) AS pages, count(*) FILTER (WHERE cards = 0) AS failed_pages,
    sum(cards)::BIGINT AS cards, sum(sold_out)::BIGINT AS sold_out, (sum(cards) - sum(sold_out))::BIGINT AS kept,
    max(advertised) AS advertised,
    CASE WHEN source = 'ssg' THEN max(last_page)
         WHEN source = 'naver' THEN ceil(max(advertised) / 40)
         WHEN source = 'kurly' THEN ceil(max(advertised) / 12) END::BIGINT AS expected_pages,
    count(DISTINCT page_no) AS distinct_pages
FROM per_page GROUP BY source, crawl_day
