"""The ten analyst-facing data marts, rebuilt daily from the core layer."""
