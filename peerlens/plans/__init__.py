"""Jobs over a folder of domain tables; each takes ``(spark, base_path)``."""
