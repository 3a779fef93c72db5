WITH {{flagged}}
SELECT extracted_at::DATE AS extract_day, count(*) AS row_count,
    count(nullif(COLUMNS('.*_flag$'), false)) AS "\0"
FROM flagged GROUP BY extract_day
