"""Column expressions that look at one row, or aggregate one group, and run no job."""
