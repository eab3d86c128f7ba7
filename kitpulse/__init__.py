"""kitpulse: device-telemetry completeness for field studies, on Spark.

A field study lends each participant a kit of sensors and a wearable. The
library links people to the units on loan to them, turns store listings and
landed export files into queryable tables, expands offset-keyed wearable
samples into local time series, and reports per-day coverage for every
participant and device. Every operator is a plain function from DataFrames to
a DataFrame built from Spark's own expressions, so Catalyst plans the work and
the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
