"""Stored products that are updated incrementally, batch by batch, without reprocessing historical readings.

Every ``apply`` is idempotent: it can be retried or resumed after a failure without double-counting a batch.
"""
