"""Computations from DataFrames to DataFrames.

One user, post or segment may hold a large share of a log. The operators therefore aggregate events before they
join or window them. A window's partition holds a few summary rows, rows that the calendar bounds (a user's days,
a series' intervals), or one of the blocks into which `ranking` splits a group.

Most operators only build a plan. Those that use an intermediate result twice checkpoint it, and so start work
when they are called.
"""
