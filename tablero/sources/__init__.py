"""Sources and sinks: stored tables, uploaded files and exports."""
