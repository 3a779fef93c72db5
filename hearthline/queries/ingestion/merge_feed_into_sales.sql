WITH {{feed}},
stored AS (SELECT listingkey, extracted_at AS seen, closedate, closeprice FROM sold_history),
versions AS (
    FROM stored
    UNION ALL
    SELECT listingkey, fetched_at, closedate, closeprice FROM feed WHERE mlsstatus = 'Closed'
),
earlier AS (
    SELECT DISTINCT ON (listingkey) * FROM stored
    ORDER BY listingkey, seen DESC, closedate DESC NULLS LAST, closeprice DESC NULLS LAST
),
merged AS (
    SELECT DISTINCT ON (listingkey) * FROM versions WHERE listingkey IS NOT NULL
    ORDER BY listingkey, seen DESC, closedate DESC NULLS LAST, closeprice DESC NULLS LAST
)
SELECT m.listingkey, m.closedate, m.closeprice,
    CASE WHEN e.listingkey IS NULL THEN 'inserted'
        WHEN e.closedate IS DISTINCT FROM m.closedate OR e.closeprice IS DISTINCT FROM m.closeprice
        THEN 'updated' ELSE 'unchanged' END AS outcome
FROM merged m LEFT JOIN earlier e ON e.listingkey = m.listingkey
