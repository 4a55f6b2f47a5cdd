-- Of the members first seen in each month, how many were active in that and each later month.
WITH active AS (SELECT DISTINCT member_id, strftime(log_tm, '%Y-%m') AS month FROM parsed),
cohorts AS (SELECT member_id, min(month) AS cohort FROM active GROUP BY member_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT cohort, month, count(*) AS members, cohort_size, count(*) / cohort_size AS share
FROM active JOIN cohorts USING (member_id) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
