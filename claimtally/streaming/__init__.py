"""Structured Streaming jobs that update stored tables as files arrive.

Ledger lines arrive up to fifteen months late and must still be included, so no job uses a watermark. State is stored
off-heap in RocksDB, and rows are pre-aggregated map-side before any stateful operator shuffles them.
"""
