"""Column expressions: time parsing, the churn definition, key-based sampling."""
