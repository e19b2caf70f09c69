"""starloom: a PySpark library for building and querying a Kimball-style sales data mart.

Layers, from source to report:

* landing  - append-only, audited copies of source extracts, one run id per landing run
* staging  - the latest landed batch, cleaned, renamed and bounded, rebuilt each run
* dimensions - type 1 and type 2 (slowly changing) dimensions replayed from landed batches
* facts    - the sales fact, loaded incrementally behind a high-water date or rebuilt in full
* reports  - star-schema and landing-layer analytics

Everything is expressed with DataFrames and Spark SQL so Catalyst plans the joins and
aggregations; the only driver-side values are run ids, counts and high-water dates.
"""

__version__ = "0.1.0"
