-- The Chinese bars once per file format.
SELECT unnest(['parquet', 'csv', 'tsv', 'feather']) AS file_format, * FROM cn_daily_ingest
