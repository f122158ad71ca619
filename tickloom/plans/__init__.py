"""Built-in jobs.

Each job takes a SparkSession and a directory of input tables, and returns a DataFrame. Jobs that write
tables also take ``out_dir``; rerunning with the same directory reuses completed outputs.
"""
