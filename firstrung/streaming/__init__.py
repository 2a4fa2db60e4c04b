"""Streaming tables that are updated incrementally as files land.

Rows may be out of order, duplicated or arbitrarily late, so no stream uses a watermark. Results
are independent of micro-batch boundaries and of where a stream is stopped.
"""
