"""Streaming jobs: the hourly station table kept up to date from arriving readings."""
