"""Ready-made jobs: each function takes ``(spark, base_dir)``, reads the stored
tables under ``base_dir`` and returns the job's result as a DataFrame."""
