"""feedwright: turn raw, continuously arriving CSV feeds into analytics-ready tables on Apache Spark.

Layers
------
* ``sources``   -- incremental CSV landing with header-bound schema evolution, lineage and
                   rescued data; versioned, write-once table storage.
* ``functions`` -- column expressions: strict number/date parsing, text normalization,
                   e-mail validation and masking.
* ``operators`` -- reusable DataFrame operators: duplicate keys, key-membership flags,
                   classify-once quality splits, latest-row-per-key (SCD type 1), KPI helpers,
                   access checks.
* ``streaming`` -- Structured Streaming jobs that maintain bronze and silver tables update by
                   update (``availableNow`` triggers, checkpoints, ``foreachBatch``).
* ``plans``     -- the retail pipeline (customers, products, orders, payments) composed from the
                   operators, plus its batch jobs and refresh orchestration.
"""

__version__ = "0.1.0"
