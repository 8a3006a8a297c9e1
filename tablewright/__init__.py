"""tablewright: DataFrame jobs that turn raw operational feeds into analysis-ready tables.

Three families of jobs share one set of operators:

* a subscriber refresh that cleans, enriches, checks and publishes a learner table,
* a hockey-statistics ingest (roster and game-log feeds, upserts, leaderboards, rolling trends),
* a five-letter word game (vocabulary from a corpus, guess validation and scoring),

plus the run bookkeeping around them (change detection, run logs, publish gates).

Everything runs on Spark's public DataFrame, SQL and Structured Streaming APIs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
