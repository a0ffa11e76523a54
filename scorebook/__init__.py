"""scorebook: a Spark-native archive and analytics library for robotics-competition results.

The archive holds seasons of events, matches, per-match scoring detail (JSON text), awards,
award names and the team roster as Parquet tables partitioned by season. Landed API
responses are flattened into that archive by season-replacing loads, and the analyses
(winning scores, within-event momentum, phase-by-phase score trajectories, award and team
histories, linked dashboard counts) are plain DataFrame plans that Catalyst optimises.

Subpackages:

* ``functions`` - column expressions (text cleaning, JSON field access, score predicates).
* ``sources``   - table access, landed-response decoding, the API fetcher and the catalog.
* ``operators`` - reusable DataFrame operators (percentiles, first/last, histograms,
  linked counts, side unnesting, whole-group sampling, season replacement).
* ``plans``     - the named analyses and maintenance jobs, each a function of
  ``(spark, root, **parameters)``.
* ``streaming`` - the continuous refresh of the archive from landed snapshots.
"""

__version__ = "0.1.0"
