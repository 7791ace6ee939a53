"""Sources and sinks: stored tables, landed feeds and paged open-data services."""
