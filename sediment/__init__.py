"""sediment: a contract-driven batch lake on Spark.

Raw extracts land as checksummed CSV batches (bronze), are gated on arrival,
refined into typed, masked and deduplicated Parquet (silver), checked for
quality and upserted into analytics tables (gold) in which every row traces to
its batch. Everything runs as Spark DataFrame jobs.
"""
