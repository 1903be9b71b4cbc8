"""Structured Streaming jobs that keep warehouse tables up to date.

Each ``start_*_stream`` or ``follow`` function starts a query and returns it. By default the query
processes all available data and stops; with ``every="30 seconds"`` it runs on a processing-time
trigger. When restarted on the same warehouse, it resumes from its checkpoint without losing or
duplicating rows.

No job uses a watermark, because late data must never be dropped. State therefore grows with the
number of keys, and is stored in RocksDB rather than on the heap.
"""
