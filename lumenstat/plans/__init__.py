"""The analyses: one function of ``(spark, base_path)`` per job.

``base_path`` is a folder holding one Parquet file per source table
(``<base_path>/<table>.parquet``). Jobs that store tables write them under
:func:`lumenstat.session.job_location`, keyed by the input folder, and return
the stored table re-read. Each module also carries reference SQL
(``*_SQL`` constants) stating what a job returns in plain SQL over views
named like the source tables; the tests compare the two.
"""
