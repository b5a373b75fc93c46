"""Column expressions for exact money arithmetic, timezone-naive times and text exports."""
