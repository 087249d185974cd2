-- The documents lose nothing.
SELECT * FROM {{dashboard_series}}
