WITH kept AS (
    SELECT DISTINCT ON (listingkey, extracted_at) listingkey, extracted_at, mlsstatus, listprice
    FROM listing_history WHERE listingkey IS NOT NULL
    ORDER BY listingkey, extracted_at, mlsstatus DESC NULLS LAST, listprice DESC NULLS LAST
),
marked AS (
    SELECT *, row_number() OVER w = 1 OR mlsstatus IS DISTINCT FROM lag(mlsstatus) OVER w
        OR listprice IS DISTINCT FROM lag(listprice) OVER w AS starts
    FROM kept WINDOW w AS (PARTITION BY listingkey ORDER BY extracted_at)
),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY listingkey ORDER BY extracted_at))::INT AS period_no
    FROM marked
)
SELECT listingkey, period_no, mlsstatus, listprice, min(extracted_at)::DATE AS valid_from,
    lead(valid_from) OVER (PARTITION BY listingkey ORDER BY period_no) AS valid_to,
    count(*) AS snapshot_count
FROM numbered GROUP BY listingkey, period_no, mlsstatus, listprice
