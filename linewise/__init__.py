"""linewise: Spark-native manufacturing analytics.

Raw factory feeds (sensor readings, machine-state periods, quality inspections,
maintenance work orders and ERP production orders) go through bronze, silver and
gold layers; silver tables are scored on five data-quality dimensions and gold
tables hold equipment-effectiveness, reliability, yield and attainment KPIs.
Every step is a DataFrame transform built from Spark's own functions.
"""

__version__ = "0.1.0"
