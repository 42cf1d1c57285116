"""Job entry points. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write output also accept ``output_dir``. If it is omitted, they write to the session's
checkpoint directory, where the output is kept until the application exits.
"""
