"""Core star schema: channel and video dimensions, and a fact table with one row per video per day."""
