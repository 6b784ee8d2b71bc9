"""Whole jobs and reports over the sales model.

Every public function named after a job or report takes ``(spark,
source_dir)``: the raw tables are read from ``<source_dir>/<table>.parquet``
and the result comes back as a DataFrame.  Parameters have defaults fixed in
the signature, so a scheduled run is repeatable.
"""
