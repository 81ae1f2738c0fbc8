"""Declared schemas of the raw tables.

Reading with a declared schema makes type drift fail loudly at the scan
instead of silently changing feature values downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(*spec: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


_LONG = LongType()
_TS = TimestampNTZType()

# Columns every activity log shares, first in each table except payment_log.
_COMMON = (("seq", _LONG), ("role_id", _LONG), ("dt", _TS), ("mtime", _TS))

SCHEMAS: dict[str, StructType] = {
    "role_roster": _fields(("role_id", _LONG), ("create_time", _TS)),
    "score_template": _fields(("role_id", _LONG), ("seq", _LONG)),
    "consume_log": _fields(
        *_COMMON,
        ("level", _LONG),
        ("use_t1", _LONG),
        ("use_t2", _LONG),
        ("use_t3", _LONG),
        ("use_t4", _LONG),
        ("remain_t1", _LONG),
        ("remain_t2", _LONG),
    ),
    "evolve_log": _fields(
        *_COMMON,
        ("type", _LONG),
        ("item_id", _LONG),
        ("num", _LONG),
        ("old_lv", _LONG),
        ("new_lv", _LONG),
    ),
    "dungeon_log": _fields(
        *_COMMON,
        ("role_level", _LONG),
        ("fb_id", _LONG),
        ("fb_type", _LONG),
        ("fb_result", _LONG),
        ("start_time", _LONG),
        ("finish_time", _LONG),
        ("day_times", _LONG),
        ("challenge_times", _LONG),
        ("exp", _LONG),
    ),
    "mission_log": _fields(
        *_COMMON,
        ("role_level", _LONG),
        ("mission_id", _LONG),
        ("mission_type", _LONG),
        ("mission_status", _LONG),
        ("total_times", _LONG),
    ),
    "session_log": _fields(
        *_COMMON,
        ("online", _LONG),
        ("offline", _LONG),
        ("reason", _LONG),
        ("map_id", _LONG),
    ),
    "payment_log": _fields(
        ("seq", _LONG),
        ("role_id", _LONG),
        ("pay", DecimalType(12, 2)),
        ("order_no", StringType()),
        ("mtime", _TS),
        ("dt", _TS),
    ),
}

# Each log's rows of the weeks before are archived in a table of the same layout.
SCHEMAS |= {name.replace("_log", "_archive"): schema for name, schema in SCHEMAS.items() if name.endswith("_log")}
