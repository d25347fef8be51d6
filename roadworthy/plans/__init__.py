"""Batch jobs.

Every job is a function ``(spark, data_dir, *, options) -> DataFrame``. Jobs that persist output take a
``folder`` and write to named subfolders of it, defaulting to a new folder in the shared workspace.
"""
