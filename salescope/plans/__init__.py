"""Named jobs. Each takes ``(spark, folder)``, where ``folder`` holds the Parquet tables, and returns a
DataFrame. Jobs that must persist something write it under the session's checkpoint folder."""
