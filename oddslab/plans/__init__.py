"""End-to-end analyses.  Each module holds DataFrame-in, DataFrame-out
functions, a ``*_at(spark, data_dir)`` form that reads the tables from a data
folder, and, where the result can be stated in plain SQL, a reference query
over the same tables used by the test-suite."""
