"""Column expressions for text, JSON, timestamps, HTTP statuses and UPDATE statements."""
