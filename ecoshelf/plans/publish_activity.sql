-- Parsed events of known members, with the member table's age, gender and region.
SELECT p.log_id, p.log_tm, p.member_id, p.message, p.log_kb, m.age_nb, m.gender_kb, m.region_kb
FROM parsed p JOIN members m ON m.id = p.member_id
