"""Plans: the study's jobs composed from operators, with their sinks."""
