"""The analyses, grouped by subject: acquisition, engagement, retention,
revenue, support, health and models.  Each function takes DataFrames and
returns a lazy DataFrame; none collects rows, caches or changes settings
(a lookup table's size is counted before it is broadcast).

Results carry no row order unless the order is part of the report (the
priority order of resolution times, the ranking of top users): a global
sort is a shuffle, so callers sort only what they present."""
