"""Predefined jobs and reports over a data directory.

Each public function takes a Spark session and the directory of input tables, and returns a DataFrame.
All other arguments are optional. Jobs that write output accept an `output_dir`, which defaults to a new
directory under `spark.checkpoint.dir`.
"""
