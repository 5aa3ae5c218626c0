"""Column expressions and small numeric helpers. Nothing here reads data or starts a job."""
