"""Ready-made reports over a folder holding the business tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``folder`` (one ``<name>.parquet`` per table) and returns a DataFrame. They
fix the parameters of the general operators for the sales, stock, shift,
upload and monitor tables, and serve as worked examples of the library.
Where a report's answer can be written as plain SQL, the SQL sits beside it
as a module constant so tests can compare the two.
"""
