WITH {{feed}}
SELECT countyorparish, {{rounded_means}}
FROM (SELECT *, {{metrics}} FROM feed)
WHERE mlsstatus = 'Closed' AND propertytype = 'Residential' AND closedate IS NOT NULL
    AND countyorparish IS NOT NULL AND {{is_valid}}
GROUP BY countyorparish
