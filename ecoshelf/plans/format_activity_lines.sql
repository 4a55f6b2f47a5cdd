-- Parsed events rendered back into the service's log line layout.
SELECT log_id,
    concat_ws(' ',
        CASE WHEN microsecond(log_tm) % 1000000 = 0 THEN strftime(log_tm, '%Y-%m-%d %H:%M:%S')
             ELSE strftime(log_tm, '%Y-%m-%d %H:%M:%S.%f') END,
        member_id::VARCHAR, message, funcName, log_kb, member_id::VARCHAR,
        coalesce(age_nb::VARCHAR, 'None'), coalesce(gender_kb, 'None'), coalesce(region_kb, 'None')) AS line
FROM parsed_full
