"""hitparade: top-K song leaderboards over play events, built on Spark.

The library turns a topic of JSON play messages (or an archive of typed plays)
into sliding event-time window counts, per-window charts, and a running board
of the highest single-window counts ever seen. Batch backfills and Structured
Streaming jobs share the same DataFrame operators.

Subpackages:

* ``sources``   -- reading the play topic and tables, publishing messages, sinks
* ``functions`` -- column-level helpers: JSON parsing, validation, report text
* ``operators`` -- window assignment, counting, ranking, peak boards, sketches
* ``plans``     -- whole batch jobs and the named queries over a tables folder
* ``streaming`` -- watermarked counting, the streaming peak board, restarts
"""

from hitparade.config import LeaderboardConfig

__all__ = ["LeaderboardConfig"]
