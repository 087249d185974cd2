"""Models trained on the wide-format time series: demand shapes, demand, CO2 and carbon risk."""
