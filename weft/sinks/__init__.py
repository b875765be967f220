"""Writers: tab-separated text, binary key-value files, per-bucket folders, quarantine outputs and
versioned keyed tables."""

from weft.sinks.files import (
    read_sequence_file,
    read_tsv_counts,
    write_quarantine,
    write_routed_text,
    write_sequence_file,
    write_tsv,
)
from weft.sinks.versions import latest_version_path, read_latest_version, write_new_version

__all__ = [
    "latest_version_path",
    "read_latest_version",
    "read_sequence_file",
    "read_tsv_counts",
    "write_new_version",
    "write_quarantine",
    "write_routed_text",
    "write_sequence_file",
    "write_tsv",
]
