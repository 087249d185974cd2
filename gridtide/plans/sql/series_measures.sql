SELECT region, time, n_defaulted, hour, renewable_contribution, renewable_ratio, renewable_percentage,
       import_dependency, energy_status, interconnection_status, sustainability_status
FROM {{measured_series}}
