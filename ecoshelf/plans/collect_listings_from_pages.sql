-- All extracted page rows in the raw listing layout, repeats kept.
SELECT source, id, title, category1, category2, category3, price, upload_date, link, img_link FROM html_rows
UNION ALL
SELECT source, id, title, category1, category2, category3, price, upload_date, link, img_link FROM json_rows
