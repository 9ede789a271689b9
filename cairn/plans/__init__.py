"""Jobs: each function takes (spark, data folder, parameters...) and returns a DataFrame.

The data folder holds one Parquet table per name (see `cairn.sources.tables`).
"""
