"""End-to-end jobs. Each public job takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the Parquet tables ``listens``, ``listens_test``,
``tracks``, ``tracks_test``, ``user_factors`` and ``track_factors``. Jobs are lazy: they
return a DataFrame and the caller decides whether to show, count or write it.
"""
