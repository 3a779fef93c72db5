WITH {{panel}}
SELECT * FROM panel ORDER BY micro_neighborhood_id, yrmo
