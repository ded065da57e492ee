"""tickframe: market trades and company news on Spark.

Ingests a trade stream and a company-news feed, validates and deduplicates
both, and derives OHLCV bars, before-and-after market reactions around each
article, daily company views, and quality and freshness reports, in batch or
with Structured Streaming. Operators are DataFrame-to-DataFrame functions in
``tickframe.operators``; ``tickframe.plans`` holds the jobs that read the
tables and run them; ``tickframe.streaming`` the continuous versions.
"""
