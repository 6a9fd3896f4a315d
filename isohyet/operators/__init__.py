"""DataFrame transformations that can be chained with ``DataFrame.transform``.

All string comparisons are case- and whitespace-sensitive.
"""
