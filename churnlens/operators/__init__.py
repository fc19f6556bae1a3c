"""DataFrame operators: business rules, the scored table, reports, campaigns and quality checks."""
