"""Sources and sinks: the message log, landed CSV files and stored tables."""
