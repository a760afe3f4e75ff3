"""Jobs that update stored tables by placing orders and refreshing derived columns.

Each job takes a warehouse transaction and a batch, so multi-table changes commit
atomically and a stream can run the same code for every micro-batch.
"""
