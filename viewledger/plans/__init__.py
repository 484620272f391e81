"""End-to-end pipelines composed from each layer's jobs: daily run, replay, backfill and rebuild."""
