-- The metric that each field of each feed becomes.
SELECT *
FROM (VALUES ('generation', 'WIND_ACTUAL', 'wind'),
             ('generation', 'SOLAR_ACTUAL', 'solar'),
             ('demand', 'SYSTEM_DEMAND', 'actual_demand'),
             ('interconnection', 'INTER_EWIC', 'inter_ewic'),
             ('interconnection', 'INTER_GRNLK', 'inter_grnlk'),
             ('interconnection', 'INTER_NET_ROI', 'interconnection'),
             ('co2', 'CO2_EMISSIONS', 'co2emission')) AS fields(feed, field, metric)
