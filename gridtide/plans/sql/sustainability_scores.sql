SELECT row_id, region, time, import_pct, co2_norm, sustainability_raw, sustainability FROM {{scored_history}}
