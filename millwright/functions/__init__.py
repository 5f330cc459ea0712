"""Column functions shared by the jobs.  All are built from Spark's native
expressions, so they stay inside whole-stage code generation."""
