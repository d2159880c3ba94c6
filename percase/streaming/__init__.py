"""Structured Streaming jobs that each maintain an output table incrementally.

Records can arrive months late and must still be counted, so none of these jobs can use a
watermark. The output table itself is the state: each micro-batch is aggregated with the same plans
as the batch jobs and merged into the affected segments. The batch ID is recorded in the same
commit, so input is processed exactly once across restarts.
"""

from percase.streaming.run import Feed

__all__ = ["Feed"]
