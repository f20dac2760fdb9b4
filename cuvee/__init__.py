"""cuvee: a Spark library for building, cleaning, matching and serving a wine catalogue harvested from
many shops.

Every job is a function from DataFrames to a DataFrame, so Catalyst plans it as a whole and it runs the
same on a laptop and on a cluster. Sub-packages:

- ``functions``: column expressions (parsing, classification, cleaning, presentation, similarity)
- ``sources``: table readers, file sinks, notes-store and listing-page extraction
- ``operators``: catalogue jobs (dedupe, publishing, corrections, carry-forward, notes, serving, matching)
- ``streaming``: incremental forms of the first-seen, notes-state and snapshot jobs
- ``plans``: one entry function per named job, taking (spark, base_dir) and reading the tables there
"""

__version__ = "0.1.0"
