"""Sources and sinks: stored tables, raw CSV export lines and the load jobs."""
