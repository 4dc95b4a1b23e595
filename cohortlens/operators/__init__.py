"""Reusable DataFrame operators: early features, statistics, ranking, sampling, metrics, profiling and sketches."""
