"""sweepforge: supervised-learning experiment workflows as Spark DataFrame jobs.

The library prepares and profiles sample tables, trains small dense networks
(bias-free multilayer perceptrons) across a cluster, sweeps hyper-parameter
grids, scores and evaluates models in batch, and analyses finished runs.

Sub-packages:

* ``sources``   -- declared-schema readers, ingestion with quarantine, sinks.
* ``functions`` -- Column-expression building blocks (activations, losses,
  curve metrics, name canonicalisation, hashing).
* ``operators`` -- DataFrame -> DataFrame operators (de-duplication, exact
  splits, scaling, profiling, scoring, metrics, run analytics, training).
* ``plans``     -- end-to-end jobs that read tables from a folder and compose
  the operators; each takes ``(spark, root)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming jobs over the epoch log and scan feed.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
