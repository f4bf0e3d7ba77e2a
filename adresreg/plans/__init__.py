"""Jobs over a folder of register tables.

Each public function takes ``(spark, data_dir, ...)`` - the folder holding
the register's Parquet tables plus named parameters - and returns a
DataFrame.  Jobs that change tables write to a :class:`Store`; when none is
given they open a fresh one under the session's shared folder, seeded with
the tables of ``data_dir``.
"""
