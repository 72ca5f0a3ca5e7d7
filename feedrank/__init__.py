"""Ranking of social-feed activity on Spark.

From append-only logs of posts, comments, likes and friendships, feedrank
rebuilds reply threads, ranks active posts by a score that decays over time,
and finds the comments liked by the largest connected groups of friends.
Every job is a DataFrame plan: batch jobs compute all days at once with the
day as a key, and streaming jobs keep their state in tables between
micro-batches.

Layout:

- ``sources``: loading the feed tables and parsing raw pipe-delimited lines.
- ``functions``: column expressions (scores, instants, report lines).
- ``operators``: DataFrame-in, DataFrame-out building blocks (deduplication,
  reply roots, lifetimes, connected components, top-k).
- ``plans``: the named jobs, each a function of ``(spark, folder)``.
- ``streaming``: Structured Streaming jobs with durable state.
"""

__version__ = "0.1.0"
