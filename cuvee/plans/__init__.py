"""One entry function per named job: each takes (spark, base_dir), reads the tables there and returns
the job's result DataFrame. Reference SQL (DuckDB dialect, tables as views under their names) sits beside
the jobs whose result SQL can state, as `*_SQL` constants."""
