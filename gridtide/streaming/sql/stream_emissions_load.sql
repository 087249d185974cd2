-- However the responses are batched, the stream ends at the table of the batch load.
SELECT * FROM {{emissions_load}}
