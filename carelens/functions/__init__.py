"""Column expressions shared by the reports, and SQL function registration."""
