"""DataFrame transformations.

Their design follows from partition sizes. After deduplication, a stock has at most one row per day, so its history is
bounded by the calendar and can be processed in one task. A date, a year or a raw vendor key has no such bound,
so those groups are pre-aggregated or ranked through :mod:`tickloom.operators.ranking`.
"""
