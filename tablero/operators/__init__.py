"""DataFrame operators: charts, profiling, cleaning, row edits, alerts and ML."""
