"""Job entry points. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
