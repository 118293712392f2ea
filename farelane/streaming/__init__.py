"""Structured Streaming jobs that update tables as deliveries arrive.

Trip corrections can arrive arbitrarily late, so a watermark cannot bound the state store. The jobs
store their state in Parquet instead and reprocess only the trips affected by each micro-batch.
"""
