"""Writers for the report tables and the keyed stores of the streaming jobs."""

from clickmart.sinks.keyed import BatchLog, IncrementStore, KeyedStore, LatestValueStore, MemberSet, ReplacedResult
from clickmart.sinks.tables import TableSink, append_run, new_task_id, overwrite_table, preview

__all__ = [
    "BatchLog",
    "IncrementStore",
    "KeyedStore",
    "LatestValueStore",
    "MemberSet",
    "ReplacedResult",
    "TableSink",
    "append_run",
    "new_task_id",
    "overwrite_table",
    "preview",
]
