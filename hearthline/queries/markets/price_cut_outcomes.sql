WITH {{sales}}
SELECT year(closedate)::INT AS year,
    CASE WHEN listprice >= originallistprice THEN 0
        ELSE 5 * ceil(20 * (originallistprice - listprice) / originallistprice) END::INT
        AS cut_up_to_percent,
    count(*) AS sale_count, avg((closeprice > listprice)::INT) AS above_last_asking_share,
    median(daysonmarket) AS median_daysonmarket, median(price_ratio) AS median_price_ratio
FROM sales WHERE closedate IS NOT NULL AND originallistprice > 0 AND listprice > 0 GROUP BY ALL
