-- Each sale of a home with the one before it.
{{sales}},
days AS (
    SELECT address, postal_code, closedate, max(closeprice) AS closeprice
    FROM (SELECT *, {{address_key}} FROM sales)
    WHERE has_address AND closedate IS NOT NULL AND closeprice IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT *, lag(closedate) OVER w AS previous_date, lag(closeprice) OVER w AS previous_price,
        (closedate - previous_date)::INT AS held_days, closeprice / previous_price AS resale_ratio
    FROM days WINDOW w AS (PARTITION BY address, postal_code ORDER BY closedate)
    QUALIFY previous_date IS NOT NULL
)
