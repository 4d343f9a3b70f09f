"""ML models that cross-check two findings: the customer types and how sales targets were set."""
