"""Structured Streaming jobs that keep curated tables current as files arrive."""

from shoplake.streaming.changes import run_change_stream
from shoplake.streaming.files import run_file_curation_stream

__all__ = ["run_change_stream", "run_file_curation_stream"]
