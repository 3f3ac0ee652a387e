"""Structured Streaming jobs that incrementally update tables as files arrive.

Rows can arrive weeks late and must still be processed, so no job sets a watermark. State is kept
in RocksDB unless the session configures another state store. Each job stores its table and
checkpoint under one ``output_dir`` and resumes from there on restart.
"""
