"""Sources and message formats: topic records, JSON-lines files, curated tables."""

from orderflow.sources.jsonl import read_jsonl_lines, scan_jsonl
from orderflow.sources.publish import encode_events, publish_events
from orderflow.sources.tables import read_table, table_path
from orderflow.sources.topic import (
    decode_messages,
    read_kafka_stream,
    read_record_files_stream,
    replay_from_offsets,
    start_filter,
)

__all__ = [
    "decode_messages", "encode_events", "publish_events", "read_jsonl_lines", "read_kafka_stream",
    "read_record_files_stream", "read_table", "replay_from_offsets", "scan_jsonl", "start_filter",
    "table_path",
]
