WITH RECURSIVE {{homes}}
SELECT * FROM homes
