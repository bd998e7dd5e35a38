"""Named jobs of the lakehouse, each a function of (spark, data_dir).

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
Jobs that write keep their files in a new folder under the session's
checkpoint root and return what they read back.
"""
