"""Predefined jobs, grouped by domain.

Each job takes a Spark session and a table ``source``, either a directory or
``catalog:<namespace>``, and returns a DataFrame. Jobs that write data take an ``output`` directory
or a catalog ``target``, and default to a new location in the shared checkpoint directory.

Each job has a ``<job>.sql`` file alongside it, with a reference query in plain DuckDB SQL that is
not designed to scale. The tests check each job's result against its reference query.
"""
