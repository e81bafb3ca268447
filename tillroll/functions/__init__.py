"""Column expressions, and the small numeric kernels that operators run inside tasks."""
