"""rinkcast: Spark-native scoring, forecasting and ranking of entities observed
period after period (players across seasons).

Subpackages:

- ``sources``: declared-schema readers for the raw feeds, ranked lists, the
  training-run manifest and member predictions, plus the stores written back.
- ``functions``: Column builders (team recoding, keys, labels, weighted scores,
  ranked-entry parsing, reproducible hash splits).
- ``operators``: DataFrame-to-DataFrame steps (latest delivery, validation,
  pivot, feed links, history windows, encoders, distributed ranking, ensembles).
- ``models``: random-forest and data-parallel neural regressors, ensemble
  training, persistence and scoring.
- ``plans``: the end-to-end jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: restartable Structured Streaming ingest of both feeds and the
  delivery-ordered upsert of the season table.
"""

__version__ = "0.1.0"
