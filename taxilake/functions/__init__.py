"""Column expressions shared by the jobs: UTC time buckets, grid cells,
exact rounding and the percent-change text.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
