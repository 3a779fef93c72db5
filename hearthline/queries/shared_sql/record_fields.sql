-- Aggregates that gather the cells of one record into typed columns.
max(as_key) FILTER (field = 'listingkey') AS listingkey,
max(as_boolean) FILTER (field = 'poolprivateyn') AS poolprivateyn,
max(as_boolean) FILTER (field = 'newconstructionyn') AS newconstructionyn,
max(as_date) FILTER (field = 'closedate') AS closedate,
max(as_date) FILTER (field = 'purchasecontractdate') AS purchasecontractdate,
max(as_date) FILTER (field = 'listingcontractdate') AS listingcontractdate,
max(as_date) FILTER (field = 'contractstatuschangedate') AS contractstatuschangedate,
max(as_number) FILTER (field = 'closeprice') AS closeprice,
max(as_number) FILTER (field = 'listprice') AS listprice,
max(as_number) FILTER (field = 'originallistprice') AS originallistprice,
max(as_number) FILTER (field = 'latitude') AS latitude,
max(as_number) FILTER (field = 'longitude') AS longitude,
max(as_number) FILTER (field = 'livingarea') AS livingarea,
max(as_number) FILTER (field = 'daysonmarket') AS daysonmarket,
max(as_number) FILTER (field = 'bedroomstotal') AS bedroomstotal,
max(as_number) FILTER (field = 'bathroomstotalinteger') AS bathroomstotalinteger,
max(cell) FILTER (field = 'unparsedaddress') AS unparsedaddress,
max(cell) FILTER (field = 'propertytype') AS propertytype,
max(cell) FILTER (field = 'listofficename') AS listofficename,
max(cell) FILTER (field = 'countyorparish') AS countyorparish,
max(cell) FILTER (field = 'mlsstatus') AS mlsstatus,
max(cell) FILTER (field = 'subdivisionname') AS subdivisionname,
max(cell) FILTER (field = 'lotsizedimensions') AS lotsizedimensions,
max(cell) FILTER (field = 'originatingsystemsubname') AS originatingsystemsubname
