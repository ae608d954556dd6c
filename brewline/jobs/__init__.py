"""Jobs: one function per table load, report or check, each taking ``(spark, landing_dir)``."""
