"""Audit settings and ignore lists."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from auditloom.functions.names import fold_text

MONITORING_SERVER = "MonitoringServer"
INSTANCE_NAME = "SQLInstanceName"
TRACE_PATH = "Transaction_Audit_path"
IGNORE_DATABASE = "IgnoreDatabase"
IGNORE_HOST = "IgnoreHost"
IGNORE_LOGIN = "IgnoreLogin"
IGNORE_APPLICATION = "IgnoreApplication"
IGNORE_PROGRAM = "IgnoreProgram"

MAX_SETTINGS = 10_000


@dataclass(frozen=True)
class SiteConfig:
    """Site-specific names that identify the audit's own activity."""

    # Application name recorded for the tracer's own events.
    tracer: str = "Tracer"
    # Databases that store audit data and administrative tools.
    admin_databases: Sequence[str] = ("Audit_Store", "Admin_Store")


@dataclass(frozen=True)
class Settings:
    """Settings as raw name-value pairs. A name may have multiple values.

    Settings are maintained manually, so they do not grow with the audit data. Holding them in
    memory lets each list become one literal predicate in the scan, avoiding joins on large tables.
    """

    pairs: tuple[tuple[str, str], ...]
    site: SiteConfig = SiteConfig()

    @classmethod
    def from_table(
        cls, table: DataFrame, site: SiteConfig = SiteConfig()
    ) -> "Settings":
        """Load ``param_name, param_value`` rows, raising if there are over ``MAX_SETTINGS``."""
        rows = table.select("param_name", "param_value").take(MAX_SETTINGS + 1)
        if len(rows) > MAX_SETTINGS:
            raise ValueError(f"The settings table holds more than {MAX_SETTINGS} rows.")
        return cls(
            tuple(sorted({tuple(row) for row in rows if None not in tuple(row)})), site
        )

    def values(self, name: str) -> list[str]:
        """Return a setting's values in ascending order. Names are case-folded for comparison."""
        return sorted(
            value for key, value in self.pairs if fold_text(key) == fold_text(name)
        )

    def value(self, name: str, default: str | None = None) -> str | None:
        """Return a setting's value: the minimum if there are several, or ``default`` if unset."""
        return min(self.values(name), default=default)

    @property
    def infrastructure_hosts(self) -> list[str]:
        """The monitoring server and the audited server, whose traffic does not count as usage."""
        return self.values(MONITORING_SERVER) + self.values(INSTANCE_NAME)

    @property
    def knows_infrastructure(self) -> bool:
        """Whether both the monitoring server and the audited server are configured."""
        return None not in (self.value(MONITORING_SERVER), self.value(INSTANCE_NAME))
