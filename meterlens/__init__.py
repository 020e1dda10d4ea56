"""meterlens: Spark analytics for electric-vehicle charger meter readings.

From a table of timestamped readings it computes monthly usage and charging days
per meter, weekday usage profiles, date-range and trailing-window views, per-meter
totals and month-by-meter tables with row, column and grand totals, and it keeps
those summaries current in batch, incremental and streaming jobs.
"""
