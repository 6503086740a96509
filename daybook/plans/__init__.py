"""Named jobs. Each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the raw export tables as Parquet
(``log_rows.parquet``, ``log_exports.parquet``, ...). Jobs that publish
tables also take ``out_root``; by default they write under the session's
shared work folder (see ``daybook.session.work_dir``).
"""
