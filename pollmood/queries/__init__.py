"""Predefined queries over a folder of input tables, each with the signature `(spark, folder)`.

Queries call the operators and jobs with fixed arguments. Jobs write to scratch space, which is retained until the
application ends. Each module has a `<module>_sql` counterpart with the equivalent DuckDB SQL, used as a reference in
tests.
"""
