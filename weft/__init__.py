"""weft: batch and streaming jobs that turn raw line files and keyed tables into typed
tables and summaries on Apache Spark.

Families of jobs:

* weather  - fixed-width daily records: import, monthly statistics, forecasts, quality reports
* yearly   - a second fixed-width layout of readings: yearly minimum
* sensors  - CSV sensor exports: cleaning, one value per point and time, time-series reports
* plays    - play logs (``user<TAB>tokens``): keyword counts, split outputs, heavy hitters
* music    - a keyed music catalogue: song counts by first word
* text     - free text: word counts, routing tokens and lines into per-letter folders
* tables   - keyed tables: projected scans, column-level upserts, cell exports

Every job is a chain of DataFrame transformations; the runnable entry points live in
:mod:`weft.jobs`.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
