-- The copy loses nothing.
SELECT * FROM {{finite_series}}
