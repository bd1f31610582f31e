"""Jobs: each reads the input tables from a folder and runs one query or load end to end.

Every job takes (spark, data_dir) and returns a DataFrame. Jobs that write
tables keep them in a fresh folder below the session's shared checkpoint
folder and return what they read back.
"""
