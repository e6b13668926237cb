"""Analysis operators: functions that take DataFrames and return a DataFrame.

By convention, ``events`` is the usage log from ``bind_events``. ``usage`` is either that log or a
table of daily counts, so reports can run on stored aggregates without scanning the raw history.
``users`` is the users table from ``bind_users``.

Operators pre-aggregate by user-feature pair and period before any sort or join. This limits skew:
each account has at most one row per feature and period, regardless of its event volume.
"""
