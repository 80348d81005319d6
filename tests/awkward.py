"""A small dataset consisting almost entirely of edge cases. All values are synthetic."""

import random
from datetime import timedelta

from tests.builders import INFRASTRUCTURE_SETTINGS, at

_HOSTS = [
    "WEB1",
    "web1 ",
    " web1",
    "web10",
    "mon01",
    "DB01 ",
    "db02",
    "jump01",
    "",
    "Höst",
]
_HOSTS += ["h" * 29 + " a", "H" * 29 + " b"]
_LOGINS = [
    "CORP\\ann",
    "corp\\ANN ",
    "corp\\dba.bob",
    "lab\\cy",
    "a.temp1",
    "",
    "ÅSA",
    "nt x",
]
_LOGINS += ["one\\" + "x" * 45, "two\\" + "X" * 45, "y" * 254 + " z"]
_APPLICATIONS = [
    "Shop",
    "shop  ",
    "Tracer ",
    "Monitor\nAgent",
    "scan7",
    "scanx",
    "",
    "帳票 📦" * 30,
]
_DATABASES = [
    "Orders_Live",
    "ORDERS_LIVE ",
    "Bill_Core",
    "billXcore",
    "Café",
    "Cafe",
    "Audit_Store",
]
_DATABASES += ["d" * 49 + " e", "dropped", ""]
_TEXTS = [
    "SELECT a FROM [s].[t] WHERE b IN (1, 2, 3)",
    "select a\r\n from s.t\twhere b in (4)",
    "UPDATE s.u SET n = 'it''s 5' WHERE k1 = 1.5 AND x = 'open",
    "select * from from a.b join\n\na.b, xfrom c.d into .",
    "SELECT 1 FROM sys.dm-exec_QUERY_stats WHERE 1=1",
    "select '" + "📦" * 995 + "' from late.name where 1",
    "",
]
_HOURS = [
    "1900-01-01",
    "2023-05-01",
    "2024-01-05",
    "2024-01-10",
    "2024-01-10 01:00",
    "2024-02-07",
]
_HOURS += ["2024-02-29 23:00", "2024-03-10 02:00", "2024-04-20", "2024-04-20 01:00"]
_HOURS += ["2024-11-03 01:00", "2024-12-31 23:00", "2025-01-10", "2025-03-01"]
_MINUTES = [0, 0, 29.5, 30, 59.9999, 60, 90.0001]
_MICROSECONDS = [
    0,
    1,
    9,
    1005,
    10**6,
    3 * 10**6,
    10**7,
    3 * 10**7,
    9 * 10**7,
    7 * 10**9,
    10**16,
]
_FLEET = ["N1", "n1 ", "n10", "web1", "n2", "CORP"]
_ACCOUNTS = ["u", "U ", "v", "g1", "G2", "g3", "nt u", "NTx"]
_SHARES = ["data", "Data ", "admin$", "ipc$ ", "a$b", "Entwürfe"]
_RULES = [
    ("monitoringserver ", "Höst"),
    ("IgnoreDatabase", "CAFE"),
    ("IgnoreDatabase", "bill%"),
    ("ignorehost", "JUMP01 "),
    ("IgnoreLogin", "CORP\\dba%"),
    ("IgnoreLogin", "%.temp_"),
    ("IgnoreLogin", "lab\\[a-c]_"),
    ("IgnoreLogin", "corp\\[a"),
    ("IgnoreApplication", "monitor_agent"),
    ("IgnoreApplication", "%agent "),
    ("IgnoreApplication", "scan[^0-9]"),
    ("IgnoreProgram", "Watch%"),
    ("IgnoreProgram", "pulse"),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all twelve tables, with nulls and duplicates wherever they are allowed."""
    pick = random.Random(seed).choice

    def pick_or_null(values):
        return pick([*values, None])

    def make_rows_with_duplicates(count, make_row):
        rows = [make_row(i) for i in range(count)]
        return rows + rows[::7]

    def pick_account():
        return pick([*(f"{host}\\" for host in _FLEET), ""]) + pick(_ACCOUNTS)

    def pick_timestamp():
        return at(pick(_HOURS)) + timedelta(minutes=pick(_MINUTES))

    clients = [
        (pick_or_null(_HOSTS), pick_or_null(_APPLICATIONS), pick_or_null(_LOGINS))
        for _ in range(60)
    ]
    summary_keys = {
        (at(pick(_HOURS)), pick(_DATABASES[:-2] + ["gone"])[:50], pick(_HOSTS)[:30])
        + (pick(_LOGINS)[-40:], pick(_APPLICATIONS)[:100])
        for _ in range(900)
    }
    handles = [bytes([i * 6, 200]) for i in range(40)]
    shares = sorted({(pick(_FLEET), pick([*_SHARES, "bare"])) for _ in range(40)})
    return {
        "trace_events": make_rows_with_duplicates(
            1500,
            lambda i: (i, pick([2, 3, 5, 9]), *pick(clients), pick_or_null(_DATABASES))
            + (
                pick_or_null([4, 5, 6, 7, 8, 9]),
                pick_or_null([51]),
                pick_or_null([pick_timestamp()] * 20),
                pick_or_null(_TEXTS),
            ),
        ),
        "stored_summary": [
            (*key, pick([0, 1, 2, 500])) for key in sorted(summary_keys)
        ],
        "db_catalog": [
            (database_id, name, pick([0, 1, 6]))
            for database_id, name in enumerate(
                ["master", "TempDB", "Idle", *_DATABASES[1:-2]], start=3
            )
        ],
        "audit_settings": [*INFRASTRUCTURE_SETTINGS, *_RULES],
        "query_stats": make_rows_with_duplicates(
            400,
            lambda _: (pick(handles), pick(handles))
            + (
                pick_or_null([bytes.fromhex("5A17C3D94B6E8F02"), *handles[::4]]),
                pick([0, 1, 3, 4, 10]),
            )
            + tuple(pick(_MICROSECONDS) for _ in range(5))
            + (pick_or_null([pick_timestamp()]),),
        ),
        "sql_text": [(handle, pick_or_null(_TEXTS)) for handle in handles[3:]],
        "exec_sessions": [
            (n, pick_or_null(["PULSE ", "watch%", "watcher", ""]))
            for n in range(51, 60)
        ],
        "exec_requests": make_rows_with_duplicates(
            25, lambda _: (pick(range(51, 62)), pick_or_null(handles))
        ),
        "host_principals": make_rows_with_duplicates(
            120,
            lambda _: (pick(_FLEET), pick(["group", "group", "local_user", "db_login"]))
            + (
                pick(_ACCOUNTS + _LOGINS),
                pick_or_null([True, False]),
                pick_or_null([True, False]),
            )
            + (
                pick_or_null(
                    [
                        [],
                        *(
                            [pick_or_null([pick_account()] * 5) for _ in range(6)]
                            for _ in range(4)
                        ),
                    ]
                ),
            ),
        ),
        "host_map": [
            ("N1.old.example", "n2.new.example"),
            ("n1", "N3"),
            ("n1 .old", "n2"),
            ("n2.old", "n10"),
            ("web1.", "n10.new"),
            ("n10", "N10 .new"),
            (None, "n4"),
            (" ", None),
            (".old", ""),
            ("corp", " .new"),
        ],
        "file_shares": make_rows_with_duplicates(
            len(shares),
            lambda i: shares[i]
            + (
                pick_or_null(["E:\\a", "e:", "D:\\E:\\b", "E", ""]),
                pick_or_null(["two\r\nlines", ""]),
            ),
        ),
        "acl_entries": make_rows_with_duplicates(
            600,
            lambda i: (i * 3, pick(_FLEET), pick(_SHARES), pick(["share", "file"]))
            + (pick_account(), pick(["Read", "Change", "Full", "read"]))
            + (
                pick(["Allow"] * 5 + ["Deny"]),
                pick_or_null(["ContainerInherit"]),
                pick_or_null(["None"]),
            ),
        ),
    }
