"""End-to-end jobs, each ``job(spark, folder) -> DataFrame``, with expected-result SQL beside them."""
