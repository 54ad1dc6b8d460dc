"""Synthetic edge-case data for a small test warehouse.

The data is skewed: one prospect accounts for a third of each table. Values fall on thresholds and
bin boundaries, timestamps tie and span a DST transition, and rows are shuffled and duplicated.
"""

import json
import random
from datetime import timedelta

from leadlight.schema import CATEGORICAL_FEATURES, FIELD_TYPES, TEXT, WORKING_COLUMNS
from tests.support import at

NAN, INF = float("nan"), float("inf")

# The last two values sort differently by code point than by UTF-16 code unit.
EDGE_CASE_CITIES = [
    "Alder",
    "alder",
    " Alder",
    "Bé",
    "Bé",
    "Select",
    "ﬁeld",
    "\U0001f3e0",
]
EDGE_CASE_STRINGS = [None, "", " ", "a, b", 'say "hi"', "back\\slash\\", "two\nlines"]
EDGE_CASE_STRINGS += ["__unknown", "#1", "null"]
PROSPECT_IDS = [None, "", "p1 ", "P1", "ﬁ", "\U0001f3e0", *(f"p{i}" for i in range(70))]
SCORES = [
    None,
    NAN,
    INF,
    -0.1,
    1.5,
    0.0,
    -0.0,
    1.0,
    0.5,
    0.7,
    0.07,
    0.29,
    0.57,
    0.9,
    0.9,
    0.9,
]
YES_NO_VALUES = [None, "No", "No", "Yes", " yES ", "yes please"]

# Deliberately malformed cells, lines and payloads.
INTEGER_CELLS = [
    "",
    " 7 ",
    "\t+3",
    "007",
    "-0",
    '"12"',
    '" 5"',
    '""',
    "1.0",
    "n/a",
    '"1,240"',
    "1e3",
]
INTEGER_CELLS += [
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "٣",
    "1_0",
]
FLOAT_CELLS = [
    "",
    "NaN",
    "nan",
    "Infinity",
    "1.5e1",
    "-.5",
    "2.",
    "+1E-2",
    "4d",
    "0x1p3",
    ".",
    "1e",
]
TEXT_CELLS = [
    "",
    '""',
    '" "',
    "  padded\t",
    ' "a, b" ',
    '" kept "',
    "back\\",
    '"end\\"',
]
TEXT_CELLS += ["#x", "Bé"]
JSON_PAYLOADS = [
    None,
    "",
    " ",
    "{}",
    " {} ",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    "{",
    '{"city": "Al',
]
JSON_PAYLOADS += ["{} x", "{}{}", "{},{}", "{}]"]
JSON_PAYLOADS += ["{'city': 'Alder'}", '{"contacted": 01}', '{"city": 1,}']
JSON_PAYLOADS += [
    '{"listings_per_session": NaN}',
    '{"City": "Alder", "app": {"contacted": "x"}}',
]
JSON_VALUES = [
    "null",
    "0",
    "-0",
    "1.0",
    "1e2",
    "2.5",
    '"3"',
    '"NaN"',
    "true",
    "[]",
    "{}",
]
JSON_VALUES += ["9223372036854775807", "9223372036854775808", "-9223372036854775809"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every warehouse table, keyed by table name."""
    factory = _RowFactory(random.Random(seed))
    return {
        "leads": factory.rows(factory.lead, 400),
        "lead_csv_lines": factory.rows(factory.csv_line, 300),
        "lead_feed": factory.rows(factory.message, 200, copies=40),
        "topic_messages": factory.rows(factory.topic_message, 200),
        "site_activity": factory.rows(factory.event, 900, copies=150),
        "score_log": factory.rows(factory.attempt, 900, copies=150),
        "agent_contacts": factory.rows(factory.contact, 60, copies=15),
        "agents": factory.rows(factory.agent, 30),
        "cities": [
            {"city": city, "country": "Land", "sales_region": f"region {i % 3}"}
            for i, city in enumerate(EDGE_CASE_CITIES[:5] + EDGE_CASE_CITIES[6:])
        ],
        "model_releases": [
            {
                "release_id": i,
                "model_version": version,
                "stage": stage,
                "traffic_pct": 10,
                "started_at": at(hours=hours),
            }
            for i, (version, stage, hours) in enumerate(_RELEASES)
        ],
    }


_RELEASES = [
    ("v1", "full", -2000),
    ("v1", "canary", -1000),
    ("v2", "shadow", -10),
    ("v9", "shadow", -10),
    ("v2", "canary", 2),
    ("v3", "canary", 2),
    ("v2", "full", 26.5),
    ("v2", "shadow", 30),
    ("v3", "shadow", 30),
    ("v1", "full", 48),
    ("v3", "canary", 60),
]


class _RowFactory:
    def __init__(self, rng: random.Random):
        self.chance, self.pick = rng, rng.choice

    def rows(self, make_row, count, copies=0):
        rows = [make_row(row_id) for row_id in range(count)]
        rows += self.chance.choices(rows, k=copies)
        self.chance.shuffle(rows)
        return rows

    def rarely(self, edge_cases, default, share=0.15):
        return self.pick(edge_cases) if self.chance.random() < share else default

    def prospect(self):
        return self.rarely(["crawler"], self.pick(PROSPECT_IDS), share=1 / 3)

    def time(self):
        half_hours = self.chance.randrange(192)
        return at(minutes=30 * half_hours, microseconds=self.rarely([1, -1, 1500], 0))

    def working(self):
        label = self.pick([0, 0, 1])
        visits = self.chance.randrange(30) + 25 * label
        return {
            "contacted": self.rarely([None, 2, -1], label),
            "total_visits": self.rarely([None, -1, 9, 10, 299, 300, 2**62], visits),
            "browse_time": self.rarely([None, -5, 0, 75, 10**6], visits + 200 * label),
            "listings_per_session": self.rarely(
                [None, NAN, INF, -INF, -1.0, 0.0, 8.0], visits / 7
            ),
            **{
                name: self.rarely(EDGE_CASE_STRINGS, self.pick(EDGE_CASE_CITIES))
                for name in CATEGORICAL_FEATURES
            },
            "prospect_id": self.prospect(),
            "lead_number": self.rarely([None], self.chance.randrange(1000)),
        }

    def lead(self, row_id):
        lead = self.working()
        created_at = at(
            days=self.chance.randrange(-40, 4), microseconds=self.pick([0, -1])
        )
        return lead | {
            "record_id": row_id,
            "city": self.rarely([f"hamlet {row_id % 25}"], lead["city"]),
            "opt_out_call": self.pick(YES_NO_VALUES),
            "opt_out_email": self.pick(YES_NO_VALUES),
            "created_at": self.rarely(
                [None, self.time(), self.time()], created_at, share=0.4
            ),
        }

    def csv_line(self, row_id):
        cells = {
            name: (
                self.rarely(TEXT_CELLS, self.pick(EDGE_CASE_CITIES))
                if data_type == TEXT
                else self.rarely(INTEGER_CELLS, self.pick(["0", "1"]), share=0.1)
            )
            for name, data_type in FIELD_TYPES.items()
        }
        cells["listings_per_session"] = self.rarely(FLOAT_CELLS, "2.25", share=0.4)
        cells["prospect_id"] = self.rarely(TEXT_CELLS, self.prospect() or "")
        line = ",".join(cells.values())
        malformed_lines = [
            "",
            " \t ",
            ",",
            "lonely",
            line + ",",
            line + ',"x, y",z',
            ",".join(FIELD_TYPES),
        ]
        return {
            "line_id": row_id,
            "file_name": f"export {row_id % 3}.csv",
            "line_no": row_id // 3 + 1,
            "line": self.rarely(malformed_lines, line),
        }

    def message(self, row_id):
        message = self.working()
        return message | {
            "message_id": row_id,
            "city": self.rarely(["Newtown", "hamlet 3", "hamlet 4"], message["city"]),
            "event_time": self.rarely([None], self.time()),
            "arrived_at": self.time(),
        }

    def topic_message(self, offset):
        fields = {
            name: value
            for name, value in self.working().items()
            if self.pick([0, 1, 1, 1])
        }
        numeric_cols = [name for name in WORKING_COLUMNS if FIELD_TYPES[name] != TEXT]
        edge_cases = JSON_PAYLOADS + [
            f'{{"{name}": {value}}}' for name in numeric_cols for value in JSON_VALUES
        ]
        payload = edge_cases[offset] if offset < len(edge_cases) else json.dumps(fields)
        return {"topic_offset": offset, "payload": payload, "arrived_at": self.time()}

    def event(self, row_id):
        event_time = self.time()
        delay = self.rarely([-(10**12), 24 * 3600 * 10**6, 24 * 3600 * 10**6 + 1], 0)
        return {
            "event_id": row_id,
            "prospect_id": self.prospect(),
            "activity": self.pick([None, "", "searched", "viewed", "saved"]),
            "listing_id": self.pick([None, 1, 2, 3, 4, 5]),
            "dwell_seconds": self.rarely(
                [None, -1, 0, 10**12], self.chance.randrange(200)
            ),
            "event_time": self.rarely([None], event_time, share=0.05),
            "arrived_at": event_time + timedelta(microseconds=delay),
        }

    def attempt(self, row_id):
        received_at = self.time()
        latency = timedelta(
            microseconds=self.rarely([0, -1], self.chance.randrange(10**6))
        )
        return {
            "score_id": row_id,
            "request_id": self.rarely([0], self.chance.randrange(200)),
            "prospect_id": self.prospect(),
            "contacted": self.pick([0, 0, 0, 1, 1, 1, None, 2]),
            "model_version": self.pick(["v1", "v1", "v2", "v3"]),
            "serving": self.pick(["live", "live", "live", "shadow", "Live"]),
            "score": self.rarely(SCORES, self.chance.random() ** 0.5, share=0.5),
            "error_code": self.rarely(["timeout", ""], None),
            "event_time": self.rarely([None], self.time()),
            "received_at": received_at,
            "scored_at": self.rarely([None], received_at + latency),
        }

    def contact(self, row_id):
        return {
            "contact_id": row_id,
            "prospect_id": self.prospect(),
            "contacted_at": self.rarely([None], self.time()),
            "recorded_at": self.time(),
        }

    def agent(self, row_id):
        return {
            "agent_id": row_id,
            "city": self.pick([None, "", *EDGE_CASE_CITIES[:6]]),
            "available": self.pick([True, True, True, False, None]),
            "open_slots": self.rarely([None, 0, -2, 2**63 - 1], 1, share=0.4),
        }
