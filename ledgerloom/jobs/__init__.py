"""Jobs that read an input directory and write, publish or maintain tables in an output directory.

Each job takes `(spark, data_dir, out_dir, settings)` and returns the data it wrote. If `out_dir` is omitted, it
writes to a scratch directory on shared storage.
"""
