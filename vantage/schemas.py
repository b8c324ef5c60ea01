"""Declared schemas and column roles for network-connection records."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# The 41 connection features of the classic intrusion-detection data, in file
# order, each with its type ("long" for counts, flags and codes, "double" for
# rates), followed by the class column.
CONNECTION_FEATURES = (
    ("duration", "long"),
    ("protocol_type", "long"),
    ("service", "long"),
    ("flag", "long"),
    ("src_bytes", "long"),
    ("dst_bytes", "long"),
    ("land", "long"),
    ("wrong_fragment", "long"),
    ("urgent", "long"),
    ("hot", "long"),
    ("num_failed_logins", "long"),
    ("logged_in", "long"),
    ("num_compromised", "long"),
    ("root_shell", "long"),
    ("su_attempted", "long"),
    ("num_root", "long"),
    ("num_file_creations", "long"),
    ("num_shells", "long"),
    ("num_access_files", "long"),
    ("num_outbound_cmds", "long"),
    ("is_host_login", "long"),
    ("is_guest_login", "long"),
    ("count", "long"),
    ("srv_count", "long"),
    ("serror_rate", "double"),
    ("srv_serror_rate", "double"),
    ("rerror_rate", "double"),
    ("srv_rerror_rate", "double"),
    ("same_srv_rate", "double"),
    ("diff_srv_rate", "double"),
    ("srv_diff_host_rate", "double"),
    ("dst_host_count", "long"),
    ("dst_host_srv_count", "long"),
    ("dst_host_same_srv_rate", "double"),
    ("dst_host_diff_srv_rate", "double"),
    ("dst_host_same_src_port_rate", "double"),
    ("dst_host_srv_diff_host_rate", "double"),
    ("dst_host_serror_rate", "double"),
    ("dst_host_srv_serror_rate", "double"),
    ("dst_host_rerror_rate", "double"),
    ("dst_host_srv_rerror_rate", "double"),
)
CLASS_COLUMN = "attack"

FEATURE_NAMES = tuple(name for name, _ in CONNECTION_FEATURES)
DOUBLE_FEATURES = tuple(name for name, t in CONNECTION_FEATURES if t == "double")
CATEGORY_CODES = ("protocol_type", "service", "flag")
NUMERIC_FEATURES = tuple(n for n in FEATURE_NAMES if n not in CATEGORY_CODES)
CONNECTION_COLUMNS = FEATURE_NAMES + (CLASS_COLUMN,)

# Positional names used by the regression job: f0..f40, then class_label.
POSITIONAL_NAMES = tuple(f"f{i}" for i in range(len(FEATURE_NAMES))) + ("class_label",)
POSITIONAL_CATEGORIES = ("f1", "f2", "f3")
POSITIONAL_NUMERIC = tuple(
    n for n in POSITIONAL_NAMES[:-1] if n not in POSITIONAL_CATEGORIES
)

_TYPES = {"long": LongType(), "double": DoubleType()}


def connection_schema(with_key: bool = False) -> StructType:
    """The declared 42-column schema; optionally led by the ``conn_id`` key."""
    fields = [StructField(n, _TYPES[t], True) for n, t in CONNECTION_FEATURES]
    fields.append(StructField(CLASS_COLUMN, StringType(), True))
    if with_key:
        fields.insert(0, StructField("conn_id", LongType(), True))
    return StructType(fields)
