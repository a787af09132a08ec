"""Table definitions for the vessel store.

``batch_id`` identifies the batch that inserted a row and increases in load order. It is null for
rows migrated from a legacy database.
"""

from wakeline.schema import DIMENSION_NAMES, RELATIONAL_SCHEMAS, REPORT_SCHEMA
from wakeline.storage.store import Table

# Vertex timestamp, clamped to the years 1 to 9999. Null for a trajectory's header row.
_VERTEX_TIME_SQL = """(TIMESTAMP_NTZ '1970-01-01 00:00:00' + cast(bigint(
    nvl2(m, least(greatest(m, -62135596800), 253402300799), NULL)) AS INTERVAL SECOND))"""


def _table_with_batch_id(name: str, dated_by: str | None = None) -> Table:
    return Table(name, f"{RELATIONAL_SCHEMAS[name]}, batch_id bigint", dated_by)


SHIP_TYPE, MOBILE_TYPE, NAV_STATUS = DIMENSION_TABLES = tuple(
    map(_table_with_batch_id, DIMENSION_NAMES)
)
MID = _table_with_batch_id("mid")
VESSEL = _table_with_batch_id("vessel")
MESSAGE = _table_with_batch_id("ais_message", dated_by="report_time")

# One row per vertex, so row size does not grow with a vessel's history and loads are append-only.
# Every trajectory starts with a header row (vertex_no 0, null coordinates). A header row on its
# own represents an empty trajectory.
TRAJECTORY = Table(
    "vessel_trajectory",
    "mmsi bigint, vertex_no bigint, x double, y double, m double, batch_id bigint",
    dated_by=_VERTEX_TIME_SQL,
)

CORE_TABLES = (*DIMENSION_TABLES, MID, VESSEL, MESSAGE, TRAJECTORY)

# The last row of each trajectory, which is all the state a load needs to extend it.
TRAJECTORY_END = Table(
    "trajectory_end", "mmsi bigint, vertex_no bigint, x double, y double"
)

# Trajectories that were null in the legacy database. Treated as empty once the vessel reports.
NULL_TRAJECTORY = Table("trajectory_null", "mmsi bigint")

# Quarantined raw reports. For a duplicate, kept_seq identifies the report that was retained.
QUARANTINE = Table("quarantine", f"{REPORT_SCHEMA}, reason string, kept_seq bigint")

# One row per completed batch, with the number of rows it added to each core table (trajectories,
# for vessel_trajectory) and the number of vertices. A batch from a feed also records its id in
# that feed.
BATCH_LOG = Table(
    "batch_log",
    ", ".join(
        f"{name} bigint" for name in ("batch_id", *RELATIONAL_SCHEMAS, "vertices")
    )
    + ", feed string, feed_batch_id bigint",
)

# Batches that were rolled back. They stay in the batch log so that reruns do not reload them.
WITHDRAWN_BATCH = Table("withdrawn_batch", "batch_id bigint")

# One row per archive delivery, whether loaded (verdict ok) or rejected. A delivery is identified
# by its path, size and modification time in epoch milliseconds.
ARCHIVE_LOG = Table(
    "archive_log",
    "batch_id bigint, path string, bytes bigint, modified bigint, verdict string, records bigint",
)
