"""casemart: a Spark warehouse for police incident report feeds.

The package turns a raw feed of report lines into a tested star schema and
answers reporting questions over it. Every step is a function over Spark
DataFrames, so the same code runs in local mode and on a cluster.

Layout:

- ``functions``: column expressions (text cleanup, wall-clock parsing,
  calendar parts, hashed keys, status flags).
- ``operators``: generic DataFrame operators (top-1 per key, rule lookups,
  dense numbering, keyed merges, data checks, top-k).
- ``sources``: reading the feed and rules, CSV round trips, snapshot
  storage and publication.
- ``plans``: the warehouse itself (staging, dedup, dimensions, fact, mart,
  checks, builds and refreshes) and the reports built on it.
- ``streaming``: Structured Streaming versions of staging, dedup, landing
  merges, fact refresh and daily counts.
"""

__version__ = "0.1.0"
