"""Sources and sinks: register tables, zipped CSV extracts, stage tables."""
