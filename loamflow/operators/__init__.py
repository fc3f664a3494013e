"""DataFrame transformations that compose with ``DataFrame.transform`` and are independent of input paths.

Readings can be heavily skewed towards one sensor or station, so no window here spans all raw
readings for a key. Readings are either aggregated to days or hours first, which bounds the row count
by the date range, or split into blocks that are processed independently and then merged.

Most operators are lazy. Those that choose between two plans first run a small job to measure their input.
"""
