-- Events and distinct members per day, page, gender, age band and region.
SELECT CAST(log_tm AS DATE) AS day, log_kb, gender_kb, (floor(age_nb / 10) * 10)::INTEGER AS age_band, region_kb,
    count(*) AS events, count(DISTINCT member_id) AS members
FROM parsed GROUP BY ALL
