"""Jobs over a warehouse folder: each takes (spark, root) and returns a DataFrame.

``root`` holds the input tables as ``<name>.parquet``. The detail tables are
defined over the whole event stream; marts, graph and reports build on them.
"""
