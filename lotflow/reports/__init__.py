"""Data quality checks for the extracts, and reports on plans, lanes, orders and usage."""
