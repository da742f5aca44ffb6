"""Streaming queries that incrementally update the output tables.

Schools enter rows weeks late and every row must be counted, so no query uses a watermark. Each
query resumes from its checkpoint, and replaying a batch after a restart is idempotent. With an
`interval` such as '1 minute' a query keeps running; without one it processes the available input
and stops.
"""
