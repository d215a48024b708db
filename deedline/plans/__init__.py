"""Jobs that read inputs, compose operators and write versioned tables."""
