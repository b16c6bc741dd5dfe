"""Predefined queries over the stored tables, each a function of ``(spark, data_dir)``.

A plan selects the input, convention and parameters, and delegates to the analyses, models, sinks
and streaming jobs. Each module has a ``_sql`` counterpart with equivalent reference queries in
plain DuckDB SQL. The tests compare the two.
"""
