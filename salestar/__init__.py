"""salestar: a Spark-native star-schema ETL for retail sales records.

Raw sale records (CSV files, Parquet or JDBC) are cleaned, modelled as a star
schema with content-hash natural keys and gap-free surrogate ids, and
aggregated into six ranked report marts, with data checks, audits and
repeatable full refreshes.  Everything runs as DataFrame plans on Spark.
"""

__version__ = "0.1.0"
