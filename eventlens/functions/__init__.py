"""Column expressions shared by the operators, reports and jobs."""
