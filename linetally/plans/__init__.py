"""Analysis definitions.

Each analysis is a function from DataFrames to a DataFrame. Its entry point ``run_<name>(spark, data_dir)``
applies it to a directory of input tables, and the adjacent ``<name>.sql`` is the equivalent query in plain
SQL. Unless a docstring says otherwise, duplicate rows and negative values are treated like any others.

Where a docstring says that an argument "is ``all_records``", or names another rollup, the function
expects usage pre-aggregated per client: ``rollups.all_records().of(usage)``.
"""
