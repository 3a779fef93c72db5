WITH {{pairs}}
SELECT * FROM pairs
