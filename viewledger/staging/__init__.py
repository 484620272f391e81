"""Staging layer: a single extract stored as strings, and the validation rules for loading its rows into core."""
