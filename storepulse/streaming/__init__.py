"""Structured Streaming jobs that incrementally update stored tables.

Manually entered rows can arrive months late and must still be counted, so no job here sets a
watermark or drops late data. Each job stores its checkpoint alongside its tables and resumes from
it on restart.
"""
