WITH s AS (
    SELECT DISTINCT ON (listingkey) listingkey, closedate, closeprice
    FROM sold_history WHERE mlsstatus = 'Closed' AND listingkey IS NOT NULL
    ORDER BY listingkey, extracted_at DESC, closedate DESC NULLS LAST, closeprice DESC NULLS LAST
),
l AS (
    SELECT DISTINCT ON (listingkey) listingkey, closedate, closeprice
    FROM listing_history WHERE mlsstatus = 'Closed' AND listingkey IS NOT NULL
    ORDER BY listingkey, extracted_at DESC, closedate DESC NULLS LAST, closeprice DESC NULLS LAST
)
SELECT coalesce(s.listingkey, l.listingkey) AS listingkey,
    CASE WHEN l.listingkey IS NULL THEN 'sale_only' WHEN s.listingkey IS NULL THEN 'listing_only'
        ELSE 'different' END AS finding,
    s.closedate AS sold_closedate, s.closeprice AS sold_closeprice,
    l.closedate AS listing_closedate, l.closeprice AS listing_closeprice
FROM s FULL JOIN l ON s.listingkey = l.listingkey
WHERE s.listingkey IS DISTINCT FROM l.listingkey OR s.closedate IS DISTINCT FROM l.closedate
    OR s.closeprice IS DISTINCT FROM l.closeprice
