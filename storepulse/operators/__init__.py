"""Reusable DataFrame transformations for the dashboard.

Most take a `scope`: grouping columns, such as zone and week, with the result computed independently
for each group. This lets a single query plan process thousands of exports without a loop.
"""
