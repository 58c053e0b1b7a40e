"""Streaming jobs that incrementally update published tables as source rows arrive.

Late data must never be dropped, so watermarks cannot be used to expire state. Job state is therefore stored in
Parquet tables and committed together with the output. Tables that grow with the stream are append-only, and a
micro-batch reads only the date partitions or buckets that contain its keys. In other tables, it overwrites only the
affected partitions. Bucket splitting and compaction of small folders run as part of the micro-batches.
"""
