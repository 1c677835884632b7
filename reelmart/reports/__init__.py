"""Reports, implemented as functions that take DataFrames and return a DataFrame.

``rows`` always means current revenue rows with a parsed ``date``: the star schema's wide view, a
filtered subset of it, or any table with the columns that the report needs. Empty sums are 0, null
grouping keys are excluded, and ranking ties are broken by name in ascending order.
"""
