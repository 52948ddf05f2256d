"""Column helpers shared by the analyses: exact rounding, calendar
arithmetic and subscription-history primitives."""
