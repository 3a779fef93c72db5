SELECT countyorparish, year(closedate)::INT AS year,
    count(*) FILTER (propertytype = 'Residential') AS sale_count,
    count(*) FILTER (propertytype = 'ResidentialLease') AS lease_count,
    median(closeprice / livingarea) FILTER (propertytype = 'Residential') AS median_price_per_sqft,
    median(closeprice / livingarea) FILTER (propertytype = 'ResidentialLease') AS median_rent_per_sqft,
    12 * median_rent_per_sqft / median_price_per_sqft AS gross_yield
FROM sold_history
WHERE propertytype IN ('Residential', 'ResidentialLease') AND {{is_valid}}
    AND countyorparish IS NOT NULL AND closedate IS NOT NULL AND closeprice / livingarea IS NOT NULL
GROUP BY 1, 2
