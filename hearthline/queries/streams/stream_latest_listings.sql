SELECT listingkey, mlsstatus, listprice, closeprice,
    (min(extracted_at) OVER (PARTITION BY listingkey))::DATE AS first_seen,
    (max(extracted_at) OVER (PARTITION BY listingkey))::DATE AS last_seen
FROM listing_history WHERE listingkey IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY listingkey
    ORDER BY extracted_at DESC, mlsstatus DESC NULLS LAST, listprice DESC NULLS LAST,
        closeprice DESC NULLS LAST
) = 1
