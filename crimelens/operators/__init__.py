"""DataFrame -> DataFrame operators: counts, outcomes, record versions, maps,
statistics, clustering, sketches and quality checks."""
