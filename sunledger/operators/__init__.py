"""DataFrame-to-DataFrame transformations of telemetry tables."""
