"""DataFrame -> DataFrame operators: cleaning, history, dimensions, checks, marts, telemetry."""
