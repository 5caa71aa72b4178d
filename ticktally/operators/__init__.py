"""DataFrame -> DataFrame operators: lines, counting, metrics, registry, reports."""
