"""Column expressions: money, calendar and time-of-day arithmetic, text keys."""
