WITH {{sales}},
weekly AS (
    SELECT observation_date AS rate_date, avg(rate_30yr_fixed) AS rate FROM mortgage_rates
    WHERE observation_date IS NOT NULL AND rate_30yr_fixed IS NOT NULL GROUP BY ALL
)
SELECT listingkey, purchasecontractdate, closeprice, rate_date, rate AS rate_30yr_fixed,
    CASE WHEN rate > 0 THEN closeprice * (rate / 1200) / (1 - pow(1 + rate / 1200, -360)) END
        AS monthly_payment
FROM sales ASOF LEFT JOIN weekly ON purchasecontractdate >= rate_date
