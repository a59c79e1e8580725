"""tablero: business-intelligence work on Spark DataFrames.

Raw tables and uploaded files go in; column profiles, cleaned tables, chart
series, automatic dashboards, KPI alerts and tabular model predictions come
out. Every operator is a function from DataFrames to a DataFrame, so Catalyst
plans and fuses the work and the same code runs on a laptop or a cluster.

Subpackages:

- ``sources``   reading uploads (CSV, workbooks, SQL dumps) and writing tables
- ``functions`` column expressions: quoting, type names, text coercion
- ``operators`` charts, profiling, cleaning steps, row edits, alerts, ML
- ``plans``     cleaning plans, the dashboard planner and end-to-end jobs
- ``streaming`` the continuous KPI monitor
- ``queries``   ready-made reports over a folder of the business tables
"""

__version__ = "0.1.0"
