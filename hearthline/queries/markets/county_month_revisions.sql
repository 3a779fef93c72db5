WITH {{sales}},
versions AS (
    SELECT *, strftime(extracted_at, '%Y-%m') AS seen_in FROM sales
    WHERE listingkey IS NOT NULL AND countyorparish IS NOT NULL AND closedate IS NOT NULL
),
months AS (SELECT DISTINCT seen_in AS as_of_month FROM versions),
winners AS (
    SELECT countyorparish, yrmo, as_of_month, listingkey, closeprice
    FROM versions JOIN months ON seen_in <= as_of_month
    QUALIFY 1 = row_number() OVER (
        PARTITION BY listingkey, as_of_month
        ORDER BY extracted_at DESC, closedate DESC, closeprice DESC NULLS LAST, countyorparish DESC
    )
),
figures AS (
    SELECT countyorparish, yrmo, as_of_month,
        count(listingkey) AS sale_count, median(closeprice) AS median_closeprice
    FROM (SELECT DISTINCT countyorparish, yrmo, as_of_month FROM versions, months)
    LEFT JOIN winners USING (countyorparish, yrmo, as_of_month)
    GROUP BY ALL
),
changed AS (
    FROM figures WINDOW in_order AS (PARTITION BY countyorparish, yrmo ORDER BY as_of_month)
    QUALIFY sale_count != lag(sale_count, 1, 0) OVER in_order
        OR median_closeprice IS DISTINCT FROM lag(median_closeprice) OVER in_order
)
SELECT countyorparish, yrmo, as_of_month,
    row_number() OVER (PARTITION BY countyorparish, yrmo ORDER BY as_of_month)::INT AS revision_no,
    sale_count, median_closeprice
FROM changed
