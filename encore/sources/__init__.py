"""Reading and writing the tables the jobs work on."""

from encore.sources.tables import (
    LISTENS_SCHEMA, TRACKS_SCHEMA, USER_FACTORS_SCHEMA, TRACK_FACTORS_SCHEMA,
    read_table, read_listens, read_tracks, read_user_factors, read_track_factors,
    table_path, write_table,
)
from encore.sources.store import StageStore, path_exists
from encore.sources.versions import VersionedTable

__all__ = [
    "LISTENS_SCHEMA", "TRACKS_SCHEMA", "USER_FACTORS_SCHEMA", "TRACK_FACTORS_SCHEMA",
    "read_table", "read_listens", "read_tracks", "read_user_factors",
    "read_track_factors", "table_path", "write_table", "StageStore", "path_exists", "VersionedTable",
]
