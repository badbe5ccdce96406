"""Whole jobs over a folder of input tables.

Each public function takes ``(spark, data_dir)`` (plus optional parameters)
and returns a DataFrame. The folder holds one Parquet table per name:
``reviews``, ``stop_words``, ``review_lines`` and ``vector_requests``.
"""
