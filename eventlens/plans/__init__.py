"""End-to-end jobs over a folder of landed feed tables.

Each job takes ``(spark, root)``, where ``root`` holds one Parquet table per
feed (``<root>/<name>.parquet``), and returns a DataFrame.
"""
