"""DataFrame operators: quality rules, routing, silver and gold models, checks, reports and alerts."""
