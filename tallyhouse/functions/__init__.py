"""Column expressions that use only built-in Spark functions and never trigger a job."""
