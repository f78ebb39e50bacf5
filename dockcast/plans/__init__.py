"""End-to-end queries over a data folder, each a function of ``(spark, data_dir)``.

A plan selects its source tables, composes operators, jobs and sinks, and returns a DataFrame. Plans
that write data take an ``output`` folder and return the data read back from it. If ``output`` is
omitted, they use a new folder under ``spark.checkpoint.dir``.
"""
