"""Column expressions and per-task numeric helpers. Nothing here triggers a Spark job."""
