WITH {{sales}}
SELECT listingkey, closedate, closeprice, originallistprice, livingarea, price_ratio, price_per_sqft,
    daysonmarket AS days_on_market, year(closedate)::INT AS year, month(closedate)::INT AS month,
    yrmo, listing_to_contract_days, contract_to_close_days
FROM sales
