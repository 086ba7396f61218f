"""quayside: turn repeated commerce file deliveries into an analytics-ready star schema on Spark.

Layers, from raw to reports:

* ``sources``    - raw feed tables, CSV ingest of landed delivery files with row lineage.
* ``functions``  - column expressions: safe typing of raw text, record hashes, text rendering.
* ``operators``  - generic DataFrame operators: latest row per key, type 2 history from
                   snapshots, point-in-time joins, keyed upserts, table constraints.
* ``plans``      - the commerce warehouse composed from them: staging, current state,
                   history, dimensions, facts, reports, data-quality checks, incremental refresh.
* ``streaming``  - Structured Streaming jobs that keep current state up to date.
"""

__version__ = "0.1.0"
