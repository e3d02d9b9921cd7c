"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per name (``tick_events.parquet``,
``csv_lines.parquet``, ``json_lines.parquet``). Jobs that publish tables write
under a fresh folder in the cluster's shared checkpoint folder and return what
they stored, read back.
"""
