"""Incremental jobs with Structured Streaming.

* :mod:`dialbook.streaming.fact_stream` keeps the priced fact table up to
  date as connection records arrive, writing each distinct record once.
* :mod:`dialbook.streaming.totals` keeps running bills and daily revenue
  from the growing fact table.
* :mod:`dialbook.streaming.upsert` merges arriving contract rows into the
  customer dimension.

Progress lives in checkpoint folders, so a stopped job resumes where it
left off without losing or repeating a record.
"""

from dialbook.streaming.fact_stream import read_fact, start_fact_stream
from dialbook.streaming.totals import latest_totals, start_running_totals
from dialbook.streaming.upsert import current_dimension, start_contract_upsert

__all__ = ["read_fact", "start_fact_stream", "latest_totals", "start_running_totals",
           "current_dimension", "start_contract_upsert"]
