"""Queries over an archive folder.

Each query is a function ``(spark, tables) -> DataFrame`` where ``tables`` is a
folder holding ``archive_lines.parquet`` (``line_id, file_name, raw``) and,
where a query needs them, ``id_keys.parquet`` (``key``), ``rule_keys.parquet``
(``list_name, key``) and ``query_lines.parquet`` (``line_no, query``).  The
functions declare plans; those that iterate, rank, search or train also run
jobs while the plan is built.  :mod:`tidepool.plans.runs` holds the jobs that write.
"""
