WITH {{screened}}
SELECT listingkey, closedate, closeprice, livingarea, daysonmarket, COLUMNS('_outlier_flag$')
FROM screened
