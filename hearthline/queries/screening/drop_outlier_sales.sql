WITH {{screened}}
SELECT listingkey, countyorparish, yrmo, closeprice, livingarea, daysonmarket, price_per_sqft
FROM screened WHERE kept
