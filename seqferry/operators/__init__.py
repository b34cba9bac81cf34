"""DataFrame operators: rules, filters, gates, comparisons, manifests and attributes."""
