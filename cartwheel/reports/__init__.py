"""Reports on the star schema. Each takes DataFrames and returns a DataFrame.

Unless a report states otherwise, event types are matched exactly and events are not deduplicated.
Revenue is the sum of the prices recorded on purchase events.
"""
