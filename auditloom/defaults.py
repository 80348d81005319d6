"""Default job arguments.

These values are specific to one site and snapshot. Only the ``jobs`` modules read them; the
underlying DataFrame transformations take each value as an explicit argument.
"""

from datetime import datetime

from auditloom.settings import SiteConfig

# Tracer name and administrative databases.
SITE = SiteConfig()

# Snapshot time of the catalog, plan cache and host inventory, and the session that captured them.
AS_OF = datetime(2025, 1, 10)
OWN_SESSION_ID = 51

# Retention cutoff: older audit rows can be deleted once they are summarized.
AUDIT_CUTOFF = datetime(2025, 1, 7)

# Database and database name pattern under review, and the date range of the trend report.
DATABASE = "orders_live"
DATABASE_PATTERN = "[B-L]%_Core"
TREND_START = datetime(2024, 1, 5)
TREND_END = datetime(2024, 4, 20)
FORECAST_BASE_YEAR = 2024

# Search criteria for query plan triage.
QUERY_HASH = "0x5A17C3D94B6E8F02"
PLAN_SEARCH = "select"
TOXIC_PLAN_SEARCH = "from%where"

# Fleet domain and drive letter mapping for host migrations.
DOMAIN_PREFIX = "CORP"
DRIVE_MAP = {"E:": "F:"}

# Target server for the audit migration and its trace output directory.
NEW_INSTANCE_NAME = "DB02"
NEW_TRACE_PATH = r"T:\traces\DB02"
