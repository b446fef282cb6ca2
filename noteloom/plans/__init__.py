"""The jobs. Each reads its tables from `data_dir`, applies operators and returns a DataFrame.

Jobs that write take a `store_dir`; see `noteloom.sources.workspace`. Where SQL can state a job's
result, the module `<topic>_sql` beside it does so in DuckDB's dialect, and tests compare the two.
"""
