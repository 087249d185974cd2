SELECT DISTINCT region, date, strftime(date, '%d-%b-%Y') AS day_label FROM {{dated_hours}}
