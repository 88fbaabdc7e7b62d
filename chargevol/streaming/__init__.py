"""Structured Streaming jobs over extract rows that arrive in batches of files."""

from chargevol.streaming.ingest import (
    current_volumes,
    extract_stream,
    start_cdm_volume_stream,
    start_charge_line_ingest,
    start_operating_room_stream,
)

__all__ = [
    "current_volumes", "extract_stream", "start_cdm_volume_stream", "start_charge_line_ingest",
    "start_operating_room_stream",
]
