"""Structured Streaming jobs that update tables as files arrive.

These jobs do not use watermarks: payments can arrive weeks late and must not be dropped, and duplicates can arrive at
any time and must not be double-counted. State is limited to keys and daily totals and is stored off-heap in RocksDB.
"""
