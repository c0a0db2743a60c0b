"""DataFrame transformations that are independent of table names and paths.

Most are lazy. Those that iterate or reuse an intermediate result eagerly materialize it to scratch storage.
"""
