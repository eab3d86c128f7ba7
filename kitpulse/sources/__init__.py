"""Sources and sinks: study tables, delimited text, folder trees."""
