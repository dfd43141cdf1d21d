"""End-to-end jobs of ``(spark, data_dir)`` that read the service's tables."""
