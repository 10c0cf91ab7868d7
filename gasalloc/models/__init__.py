"""Models that impute missing input data. Each is fitted on aggregates and can be stored as a table."""
