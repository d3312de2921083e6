"""Structured Streaming jobs.

Snapshots arrive hours late and rows are redelivered, and none may be lost or counted twice. That
rules out watermarks, without which a state store grows for ever. Whatever has to be remembered
about the past is therefore kept in ledgers, of which a batch reads only the stretch of time that it
has rows for, and to which it writes only what it changes. Every batch can be replayed after a
failure without changing the result.
"""
