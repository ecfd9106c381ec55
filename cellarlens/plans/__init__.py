"""End-to-end jobs: ``job(spark, data_dir) -> DataFrame``.

Each job reads the raw feeds of ``data_dir`` (one Parquet file per feed) and
returns its result as a DataFrame; jobs with side effects (stored tables,
exported files, model bundles, streams) perform them before returning.
"""
