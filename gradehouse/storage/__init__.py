"""Parquet tables and run zones on the cluster's shared file system.

Data is never overwritten in place: new files are written first, then published by committing a small manifest.
"""
