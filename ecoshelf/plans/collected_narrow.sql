-- Collected ssg rows, as the narrow raw listing table.
SELECT id, title, price, link, img_link FROM collected WHERE source = 'ssg'
