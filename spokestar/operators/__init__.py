"""DataFrame operators: pure functions from DataFrames to a DataFrame.

Nothing here writes or collects table data; each operator only extends the
logical plan, so Catalyst can prune columns, push filters into the scans and
fuse adjacent operators into one stage.
"""
