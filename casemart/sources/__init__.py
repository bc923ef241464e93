"""Reading and writing: the feed and rules, CSV files, snapshots and publication."""

from casemart.sources.csv import cast_by_name, read_csv_text, read_csv_typed, write_csv
from casemart.sources.feed import (
    conform,
    header_to_column,
    read_delivery,
    read_feed,
    read_feed_csv,
    read_rules,
    table_path,
)
from casemart.sources.store import (
    create_views,
    new_snapshot_id,
    publish,
    published_location,
    read_table,
    replace_table,
    run_folder,
    work_root,
    write_table,
)

__all__ = [
    "cast_by_name",
    "conform",
    "create_views",
    "header_to_column",
    "new_snapshot_id",
    "publish",
    "published_location",
    "read_csv_text",
    "read_csv_typed",
    "read_delivery",
    "read_feed",
    "read_feed_csv",
    "read_rules",
    "read_table",
    "replace_table",
    "run_folder",
    "table_path",
    "work_root",
    "write_csv",
    "write_table",
]
