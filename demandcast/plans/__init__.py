"""Runnable jobs, each taking ``(spark, source_dir)``, with reference SQL beside each module."""
