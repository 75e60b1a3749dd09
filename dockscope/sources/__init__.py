"""Readers for the feed and its side tables, and writers for results."""

from dockscope.sources.feed import (
    allow_list,
    only_named_files,
    read_dock_lines,
    read_feed_text,
    read_feed_values,
    read_profile_requests,
    read_replay_files,
    read_station_directory,
    read_table,
    table_path,
)

__all__ = [
    "allow_list", "only_named_files", "read_dock_lines", "read_feed_text",
    "read_feed_values", "read_profile_requests", "read_replay_files", "read_station_directory", "read_table", "table_path",
]
