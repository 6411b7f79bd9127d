"""ridgeline: DataFrame operators for preparing, fitting, combining and scoring
predictive models, and for turning CT slice tables into masks, regions and
per-patient features, all expressed as Spark SQL / MLlib jobs.

Layout:
  sources    readers with explicit schemas, file manifests and sinks
  functions  column-level helpers (seeded hashing, probabilities, arrays)
  operators  DataFrame -> DataFrame building blocks (splits, scalers, models,
             metrics, ensembles, calibration, text, imaging)
  plans      end-to-end jobs over named input tables, one function per job
  streaming  incremental jobs built on Structured Streaming
"""

__version__ = "0.1.0"
