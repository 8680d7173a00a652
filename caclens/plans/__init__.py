"""Jobs: each reads a landing folder, runs operators and returns a DataFrame.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds one
Parquet dataset per raw table.  Jobs that store results write them under
the session's storage root, in a folder of their own for each landing
folder, and return what they stored.
"""
