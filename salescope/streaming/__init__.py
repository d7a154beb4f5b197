"""Keeping monthly aggregates current as order lines arrive: a Structured Streaming job and an
incremental batch refresh, both restartable without losing or double counting lines."""
