"""A hand-written feed with one case per warehouse rule.

All rows are made up for the tests. Unless a row overrides it, a line has
code 03014, category Robbery, resolution Open or Active, an incident at
2023/06/14 09:15:00 AM reported at 10:00:00 AM, corner A ST \\ B ST in
Harbor, district North, at 37.7749, -122.4194.
"""

from __future__ import annotations

from casemart.schemas import FEED_COLUMNS, FEED_SCHEMA

DEFAULTS = {
    "incident_datetime": "2023/06/14 09:15:00 AM",
    "report_datetime": "2023/06/14 10:00:00 AM",
    "report_type": "Initial",
    "filed_online": None,
    "incident_code": "03014",
    "incident_category": "Robbery",
    "resolution": "Open or Active",
    "intersection": "A ST \\ B ST",
    "police_district": "North",
    "analysis_neighborhood": "Harbor",
    "latitude": 37.7749,
    "longitude": -122.4194,
    "data_loaded_at": "2023/06/21 08:00:00 AM",
}

# (report id, case number, overrides)
ROWS = [
    (1, "230000001", {"resolution": "Cite or Arrest Adult"}),
    (2, "230000001", {"report_datetime": "2023/06/20 10:00:00 AM"}),
    (3, "230000002", {"resolution": "Unfounded", "report_datetime": "2023/06/20 10:00:00 AM"}),
    (4, "230000002", {"resolution": "Cite or Arrest Adult"}),
    (9, "230000003", {"resolution": "Unfounded"}),
    (10, "230000003", {"resolution": "Exceptional Adult"}),
    (10, "230000003", {"resolution": "Exceptional Adult", "incident_code": "07021",
                       "incident_category": "  motor vehicle theft?"}),
    (11, "230000004", {}),
    (12, "230000004", {"resolution": "Cite or Arrest Adult", "latitude": None}),
    (13, "230000005", {"incident_category": None}),
    (14, "230000006", {"longitude": None}),
    (15, "230000007", {"analysis_neighborhood": None}),
    (16, "230000008", {"intersection": None}),
    (17, "230000009", {"police_district": "Out of SF"}),
    (18, "230000010", {"police_district": None}),
    (19, "000000000", {}),
    (20, None, {}),
    (21, "230000011", {"incident_code": "13030", "incident_category": "Human Trafficking (A), Other",
                       "police_district": "South"}),
    (22, "230000012", {"incident_code": "12100", "incident_category": "WEAPONS OFFENSE"}),
    (23, "210000013", {"incident_datetime": "2021/12/31 11:59:00 PM", "report_datetime": "2022/01/01 12:05:00 AM"}),
    (24, "220000014", {"incident_datetime": "2022/01/01 12:00:00 AM"}),
    (25, "270000015", {"incident_datetime": "2027/03/14 02:30:00 AM", "report_datetime": "2027/03/14 12:00:00 PM"}),
]


def golden_rows(changes: dict[int, dict] | None = None, extra: list[dict] | None = None) -> list[dict]:
    """The golden lines as dicts; ``changes`` maps a 1-based row number to overrides."""
    out = []
    for n, (rid, case, over) in enumerate(ROWS, start=1):
        row = dict(DEFAULTS)
        row.update(over)
        code = row["incident_code"]
        row.update(
            row_id=n,
            incident_id=rid,
            incident_number=case,
            incident_subcategory=f"Sub {code}",
            incident_description=f"Desc {code}",
        )
        row.update((changes or {}).get(n, {}))
        out.append(row)
    return out + list(extra or [])


def golden_feed(spark, changes=None, extra=None, drop: tuple[int, ...] = ()):
    rows = [r for n, r in enumerate(golden_rows(changes, extra), start=1) if n not in drop]
    return spark.createDataFrame([tuple(r[c] for c in FEED_COLUMNS) for r in rows], FEED_SCHEMA)
