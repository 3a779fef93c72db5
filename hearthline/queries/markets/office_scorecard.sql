WITH snapshots AS (
    SELECT *, {{office}} FROM listing_history
    WHERE propertytype = 'Residential' AND listingkey IS NOT NULL
),
prices AS (
    SELECT office, median(lowest) AS median_listprice
    FROM (SELECT office, min(listprice) AS lowest FROM snapshots GROUP BY office, listingkey)
    GROUP BY office
)
SELECT office, count(DISTINCT listingkey) AS listing_count,
    count(DISTINCT listagentfullname) AS agent_count,
    count(DISTINCT listingkey) FILTER (mlsstatus = 'Closed') AS closed_count,
    count(DISTINCT listingkey) FILTER (listprice < originallistprice) AS reduced_count,
    median_listprice
FROM snapshots JOIN prices USING (office) GROUP BY ALL
