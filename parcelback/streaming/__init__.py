"""Structured Streaming versions of the batch jobs. Results do not depend on batch size, arrival order or restarts.

Each job stores its tables and checkpoints in its `output_dir` and resumes when restarted with the same directory.
There are no watermarks, because order rows can arrive weeks late and must not be dropped. State therefore
grows with the data and is stored on disk in RocksDB.
"""
