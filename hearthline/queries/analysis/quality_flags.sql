WITH {{flagged}}
SELECT listingkey, closedate, closeprice, COLUMNS('_flag$') FROM flagged
