"""Column expressions and small frame shapers for report display."""
