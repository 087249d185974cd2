SELECT * EXCLUDE (date), date FROM {{dated_hours}} WHERE date BETWEEN DATE '2025-03-11' AND DATE '2025-04-09'
