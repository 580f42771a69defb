"""DataFrame operators that process many time series at once.

Unless documented otherwise, readings have the columns ``series_id``, ``ts`` and ``load_mw``, as
returned by :func:`wattwarden.operators.readings.standardise_readings`, and rows with the same
series and timestamp are duplicates that are counted once.

Operators that process a series in time order keep a ``_segment`` column in their output, so the
next operator can avoid another shuffle. See :mod:`wattwarden.operators.segments`.
"""
