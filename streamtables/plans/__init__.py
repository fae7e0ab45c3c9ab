"""Ready-made jobs, one module per data domain.

Every public job takes ``(spark, data_dir)``, reads the stored tables it
needs from ``data_dir`` and returns a DataFrame. Streaming jobs keep their
checkpoints and sink tables under the session's checkpoint folder.
"""
