"""cabflow: machine learning on taxi-trip tables and streams, expressed as Spark jobs.

The package computes calendar, ratio, rolling-window and lag features, keeps
aggregate feature states up to date as trips arrive, embeds zone text and runs
exact, filtered and approximate cosine search, and trains, stores, applies and
evaluates boosted-tree tip classifiers.  Every operator is a DataFrame (or
Column) transformation, so Catalyst plans it and the cluster runs it.

Subpackages:

* ``functions``  -- Column -> Column expressions (calendar keys, rounding,
  ratios, fingerprints, vector arithmetic).
* ``sources``    -- table scans, declared schemas, validated loads and sinks.
* ``operators``  -- DataFrame -> DataFrame building blocks (global time
  windows, aggregate states, tree-ensemble scoring, metrics, splits, vector
  search, indexing, embedding).
* ``plans``      -- the end-to-end jobs over the trip, zone, state and model
  tables, each a function of ``(spark, tables_dir)``.
* ``streaming``  -- Structured Streaming versions of the feature view, the
  ingest and the scoring jobs.
"""

__version__ = "0.1.0"
