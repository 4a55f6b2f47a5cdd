-- Collected naver and kurly rows, as the wide raw listing table.
SELECT source, id, title, category1, category2, category3, price, upload_date, link, img_link
FROM collected WHERE source IN ('naver', 'kurly')
