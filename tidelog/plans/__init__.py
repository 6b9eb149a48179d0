"""Ready-made jobs: each takes a SparkSession and a folder of tables and returns a DataFrame."""
