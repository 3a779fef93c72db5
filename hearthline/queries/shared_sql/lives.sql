-- One row per residential listing with the earliest date of each milestone.
lives AS (
    SELECT listingkey, min(countyorparish) AS countyorparish,
        min(listingcontractdate) AS started, min(purchasecontractdate) AS contracted,
        min(contractstatuschangedate) FILTER (mlsstatus != 'Active') AS deactivated,
        max(extracted_at)::DATE AS last_seen
    FROM listing_history WHERE propertytype = 'Residential' AND listingkey IS NOT NULL
    GROUP BY listingkey
)
