WITH versions AS (SELECT DISTINCT * EXCLUDE (extract_month, extracted_at) FROM sold_history),
changes AS (
    SELECT listingkey, field
    FROM (SELECT listingkey, COLUMNS(* EXCLUDE listingkey)::VARCHAR FROM versions)
        UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE listingkey)))
    GROUP BY ALL HAVING count(DISTINCT [cell]) > 1
)
SELECT listingkey, count(*) AS row_count,
    (SELECT count(*) FROM versions v WHERE v.listingkey = s.listingkey) AS version_count,
    count(DISTINCT extract_month) AS month_count,
    (
        SELECT coalesce(string_agg(field, ',' ORDER BY field), '') FROM changes c
        WHERE c.listingkey = s.listingkey
    ) AS changed_fields
FROM sold_history s WHERE listingkey IS NOT NULL GROUP BY listingkey HAVING count(*) > 1
