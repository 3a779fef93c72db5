WITH {{sales}}, {{monthly}}
SELECT listingkey, countyorparish, listingcontractdate, purchasecontractdate, closedate,
    contractstatuschangedate, closeprice, originallistprice, livingarea, daysonmarket,
    bedroomstotal, bathroomstotalinteger, latitude, longitude, yrmo AS year_month, rate_30yr_fixed
FROM sales LEFT JOIN monthly ON rate_month = yrmo
