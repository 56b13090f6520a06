"""Client analyses: acquisition and churn, value scoring and similarity."""
