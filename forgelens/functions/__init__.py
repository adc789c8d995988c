"""Column expressions for JSON values, UTC time, logins and ratios."""
