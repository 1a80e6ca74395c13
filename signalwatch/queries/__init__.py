"""Named queries over a folder of tables: each takes ``(spark, sf_dir)`` and returns a DataFrame.

The folder contains ``<table>.parquet`` for the logs ``train_log`` and ``field_log``, the uploads
``log_files``, the ``score_archive``, and a detector's four tables with the prefix ``saved_``.
Queries that wrap a job run it and write its output to the session's shared scratch folder.
"""
