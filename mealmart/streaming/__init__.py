"""Incremental table maintenance with Structured Streaming.

Each micro-batch is processed by the same job used for batch runs. Deduplication state lives in
warehouse tables rather than a state store, so no watermark is needed and late-arriving rows are
always processed.
"""
