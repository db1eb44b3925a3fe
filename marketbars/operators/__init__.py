"""DataFrame -> DataFrame operators: bar roll-ups, merges, alerts, quality checks."""
