"""Structured Streaming jobs that keep warehouse tables up to date between full loads.

None uses a watermark: order lines can arrive a year late and must never be dropped.
"""
