WITH {{inventory}}
SELECT * FROM inventory
