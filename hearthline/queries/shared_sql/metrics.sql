-- The market metrics of a sale.
closeprice / nullif(originallistprice, 0) AS price_ratio,
closeprice / nullif(livingarea, 0) AS price_per_sqft,
strftime(closedate, '%Y-%m') AS yrmo,
(purchasecontractdate - listingcontractdate)::INT AS listing_to_contract_days,
(closedate - purchasecontractdate)::INT AS contract_to_close_days
