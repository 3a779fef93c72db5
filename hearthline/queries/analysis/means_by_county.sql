WITH {{sales}}
SELECT countyorparish, {{rounded_means}}
FROM sales WHERE countyorparish IS NOT NULL GROUP BY countyorparish
