"""Structured Streaming versions of the jobs, and the tables that they maintain.

Messages can be redelivered days later and verdicts can take weeks. By default the streams set no
watermark, so late data is never dropped; state is stored in RocksDB and holds little more than
keys. For a stream that runs indefinitely, set a ``horizon`` after which its state expires.
"""
