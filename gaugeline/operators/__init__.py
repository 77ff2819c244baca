"""DataFrame operators.

Readings have the columns ``instrument_id``, ``timestamp`` (timezone-naive, in UTC) and ``reading``.
Where an operator takes ``by``, those grouping columns identify independent analyses within one table.

Readings can be heavily skewed towards one instrument, so they are only aggregated or joined to lookups,
never windowed by instrument. Windowing buckets is safe: the valid date range spans 2.6 million hours,
which bounds an instrument's bucket count regardless of how many readings it has.
"""
