"""Schema of a network connection record."""

from __future__ import annotations

from collections.abc import Mapping

from clusterwatch.functions.columns import quoted

# The 42 record columns and their types, in capture file field order.
RECORD_TYPES = {
    "duration": "INT",
    "protocol_type": "STRING",
    "service": "STRING",
    "flag": "STRING",
    "src_bytes": "INT",
    "dst_bytes": "INT",
    "land": "INT",
    "wrong_fragment": "INT",
    "urgent": "INT",
    "hot": "INT",
    "num_failed_logins": "INT",
    "logged_in": "INT",
    "num_compromised": "INT",
    "root_shell": "INT",
    "su_attempted": "INT",
    "num_root": "INT",
    "num_file_creations": "INT",
    "num_shells": "INT",
    "num_access_files": "INT",
    "num_outbound_cmds": "INT",
    "is_host_login": "INT",
    "is_guest_login": "INT",
    "count": "INT",
    "srv_count": "INT",
    "serror_rate": "DOUBLE",
    "srv_serror_rate": "DOUBLE",
    "rerror_rate": "DOUBLE",
    "srv_rerror_rate": "DOUBLE",
    "same_srv_rate": "DOUBLE",
    "diff_srv_rate": "DOUBLE",
    "srv_diff_host_rate": "DOUBLE",
    "dst_host_count": "INT",
    "dst_host_srv_count": "INT",
    "dst_host_same_srv_rate": "DOUBLE",
    "dst_host_diff_srv_rate": "DOUBLE",
    "dst_host_same_src_port_rate": "DOUBLE",
    "dst_host_srv_diff_host_rate": "DOUBLE",
    "dst_host_serror_rate": "DOUBLE",
    "dst_host_srv_serror_rate": "DOUBLE",
    "dst_host_rerror_rate": "DOUBLE",
    "dst_host_srv_rerror_rate": "DOUBLE",
    "label": "STRING",
}

RECORD_COLUMNS = tuple(RECORD_TYPES)
FEATURES = tuple(name for name in RECORD_COLUMNS if name != "label")
CATEGORIES = tuple(name for name in FEATURES if RECORD_TYPES[name] == "STRING")
NUMERICS = tuple(name for name in FEATURES if name not in CATEGORIES)


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())
