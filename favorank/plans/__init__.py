"""End-to-end jobs composed from the operators.

``report_jobs``   favourite reports and per-user tables over a folder of tables
``line_jobs``     ingest checks over raw export lines
``quality_jobs``  data-quality profiles
``model_jobs``    the rating model
``incremental``   the report refreshed from saved per-user state
``staged``        the report through three saved stage tables
``file_jobs``     the job over a directory of CSV exports (``job`` is its command line)
"""
