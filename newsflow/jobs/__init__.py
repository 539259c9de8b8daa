"""Named queries: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder of Parquet tables (``news_corpus``, ``messages``,
``feed_pages``, ``fetch_windows``, ``section_names``).  Jobs that must write (models,
topic folders, stream checkpoints) write below a fresh folder inside the session's
checkpoint folder.
"""
