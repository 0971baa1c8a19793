"""Column expressions for parsing individual cells of manually entered sheets."""
