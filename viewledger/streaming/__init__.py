"""Structured Streaming jobs that update tables as files arrive, instead of waiting for the daily run.

Each job is a function `(spark, landing, root, pace)` that reads `<landing>/<table>/`, stores its tables and checkpoints
under `root`, and returns the running query. Results are independent of arrival order, batch sizes and restarts.

Files can arrive days late and must still be processed, so no watermark could safely evict Spark-managed state. The jobs
persist their state in tables instead. Each micro-batch appends only its changes (see `ledger`), and its state lookups
read only the key columns for the dates in that batch.
"""
