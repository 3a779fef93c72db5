WITH {{panel}},
members AS (
    SELECT ln(price_per_sqft) AS y, unnest(['neighborhood', 'postalcode', 'county']) AS segmentation,
        unnest([micro_neighborhood_id, postalcode[:5], countyorparish]) AS segment
    FROM labelled
    WHERE price_per_sqft IS NOT NULL AND postalcode IS NOT NULL AND countyorparish IS NOT NULL
),
centered AS (
    SELECT *, avg(y) OVER (PARTITION BY segmentation) AS overall,
        avg(y) OVER (PARTITION BY segmentation, segment) AS own
    FROM members
)
SELECT segmentation, count(y) AS sale_count, count(DISTINCT segment) AS group_count,
    CASE WHEN max(y) > min(y) THEN sum(pow(own - overall, 2)) / sum(pow(y - overall, 2)) END
        AS explained_share
FROM (SELECT unnest(['neighborhood', 'postalcode', 'county']) AS segmentation)
LEFT JOIN centered USING (segmentation)
GROUP BY segmentation
