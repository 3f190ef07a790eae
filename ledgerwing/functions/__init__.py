"""Column expressions for strict parsing, dates, strings, sort orders and Python UDFs."""
