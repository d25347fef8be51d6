"""Small edge-case input tables with nulls, ties, duplicates, corrupt records and one heavily skewed key.

All people, responses and files are synthetic test data, and the corruption is deliberate.
"""

import json
from datetime import UTC, date, datetime, timedelta
from html import escape
from random import Random

from tests.support.fernet import KEYS, make_token
from tests.support.rules import BDVL, PDVL, RANKED_STATUSES, TDVL
from tests.support.tables import ROSTER_COLUMNS

PLACEHOLDER_IDENTITY = ("S0000000A", "01-01-1990")
EDGE_CASE_NRICS = [
    None,
    "",
    "NA",
    "s0000001a",
    " S0000002-A\t",
    "S0000003A\n",
    "S0000003A\r",
    "S٠٠٠٠٠٠١A",
    "S000001A",
]
EDGE_CASE_NRICS += [
    "S00000011A",
    "S0000010A",
    "0S000001A",
    "S000000🚕A",
    "S0000001",
    "M0000001A",
    "S" * 300,
]
EDGE_CASE_DATES = [
    None,
    "",
    "N.A.",
    "1-2-1980",
    " 1-02-1980",
    " 01-02-1980",
    "01-02-1980 ",
    "1/2/1980",
    "1980-2-1",
    "1-2/1980",
]
EDGE_CASE_DATES += [
    "31-02-1980",
    "29-02-1900",
    "10-10-1582",
    "01-01-0000",
    "0001-1-1",
    "01-02-80",
    "01-02-1980\n",
    "00-01-1980",
]
EXPIRIES = [
    "31-01-2027",
    "01-12-2030",
    "2027-01-31",
    "31/1/2027",
    "29-06-2026",
    "30-06-2026",
    "30-07-2026",
    "31-07-2026",
]
EXPIRIES += ["29-08-2026", "28-09-2026", "29-09-2026"]
NAMES = [
    None,
    "",
    " ",
    "NA",
    "null",
    " padded ",
    'Al "Ace", Jr',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "#1",
]
NAMES += [
    "cr\rhere",
    "crlf\r\nhere",
    "\n",
    "\r",
    "Zoë 🚕",
    "\N{BYTE ORDER MARK}x",
    "nul\0",
    "tab\t",
    "x" * 5000,
    "${x}",
]
LICENCE_TYPES = [TDVL, PDVL, BDVL] * 5 + [
    None,
    "",
    "Pedal & Cart Permit",
    TDVL.lower(),
    TDVL + " ",
]
STATUSES = (
    ["Valid"] * 14 + RANKED_STATUSES + [None, "", "valid", "Under Review", "Absent"]
)

_LICENCE_JSON = f'{{"type":"{TDVL}","status":"Valid","expiryDate":"31-01-2027"}}'
_VALID_BODY = f'{{"status":{{"statusCode":1}},"vlInfos":[{_LICENCE_JSON}]}}'
EDGE_CASE_BODIES = [
    *[
        None,
        "",
        " ",
        "null",
        "[]",
        "{}",
        "7",
        '"{}"',
        "<html>502</html>",
        f"[{_VALID_BODY}]",
        _VALID_BODY[:-1],
        f" \t{_VALID_BODY}\r\n",
    ],
    *[
        _VALID_BODY + suffix
        for suffix in ("x", "]", ",1", ",1]", "{}", "}", "\0", "\N{NO-BREAK SPACE}")
    ],
    *[
        "\N{BYTE ORDER MARK}" + _VALID_BODY,
        "{'vlInfos':[]}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\t"}',
        r'{"a":"\q"}',
    ],
    *[
        f'{{"status":{status},"vlInfos":[{_LICENCE_JSON}]}}'
        for status in ("null", "0", '"{}"', "[]", "{}", '{"StatusCode":0}')
    ],
    *[
        _VALID_BODY.replace(":1}", f":{code}}}")
        for code in ("0", "-0", "0.00", "-0e3", "false", '"0"', "null", "[0]", "0.5")
    ],
    *[
        f'{{"vlInfos":{items}}}'
        for items in (
            "null",
            "false",
            "0",
            "0.0",
            '""',
            "{}",
            "[ ]",
            "true",
            "1",
            '"[]"',
            _LICENCE_JSON,
        )
    ],
    *[
        f'{{"vlInfos":[{_LICENCE_JSON},{item}]}}'
        for item in ("null", "1", '"{}"', "[]", "{}", '{"Type":"x","status":"Valid"}')
    ],
    *[
        _VALID_BODY.replace('"31-01-2027"', value)
        for value in ("20270131", "true", "null", '["x"]', '{"a":1,"a":2}', r'"a\"b"')
    ],
    *[
        _VALID_BODY[:-1] + f",{member}}}"
        for member in (
            '"vlInfos":""',
            '"vlInfos":[]',
            '"status":"x"',
            '"type":"x"',
            '"":{"":[[1]]}',
        )
    ],
    _VALID_BODY.replace('"Valid"', '"Valid","status":"Revoked"'),
    _VALID_BODY.replace('2027"', '2027","status":"Suspended"'),
    _VALID_BODY.replace(":1}", ':1,"statusCode":0}'),
    _VALID_BODY.replace("Valid", "\\" + "u0052evoked").replace(
        "vlInfos", "vl\\" + "u0049nfos"
    ),
    '{"a.b":{"c[]":[{"d":[1.5e300,true,null,"x :"]}]},"a":{"b":123456789012345678901234567890}}',
]

_HEADER_ROW = "<tr><th>VL Type</th><th>Status</th><th>Expiry Date</th></tr>"
_ROW = f"<tr><td>{TDVL}</td><td>Valid</td><td>31-01-2027</td></tr>"
_TABLE = f"<table>{_HEADER_ROW}{_ROW}</table>"
_CONTAINER_CONTENTS = [
    "",
    "Loading...",
    " Loading...",
    "<p>Loading...</p>",
    f"<br>Loading&#46;..{_TABLE}",
    "<div></div>Loading...",
]
_CONTAINER_CONTENTS += [
    "<p>No record Found.</p>",
    "No record found",
    "<table></table>",
    f"<table></table>{_TABLE}{_TABLE}",
]
_CONTAINER_CONTENTS += [
    f"<table>{_HEADER_ROW}</table>",
    f"<div><div></div></div><div>{_TABLE}</div>",
    f"<!-- </div> -->{_TABLE}",
]
_CONTAINER_CONTENTS += [
    f"<table>{_HEADER_ROW}<tr></tr><tr><td>{TDVL}</td></tr></table>",
    _TABLE.replace("Valid", _TABLE),
]
EDGE_CASE_PAGES = [
    *[
        None,
        "",
        _TABLE,
        f'<p id="license-results">{_TABLE}</p>',
        f'<div data-id="license-results">{_TABLE}</div>',
    ],
    *[
        f'<div id="license-results">{content}</div><p>No record Found</p>{_TABLE}'
        for content in _CONTAINER_CONTENTS
    ],
    f'<div id="license-results-old">Loading...</div><DIV title="a > b" ID=\'license-results\'>{_TABLE}</DIV>',
    f'<!-- <div id="license-results">Loading...</div> --><div id=license-results>{_TABLE}',
    f'<script>x = \'<div id="license-results">Loading...</div>\'</script><div id = "license-results">{_TABLE}</div>',
]

EDGE_CASE_CSV = [
    None,
    "",
    "\n\r\n",
    "\N{BYTE ORDER MARK}",
    "driver_id",
    'driver_id\n"open',
    'driver_id\n"a""',
    "a,b\n1,2,3",
    ",\n,",
]
EDGE_CASE_CSV += [
    'driver_id\n""\n \n\n7',
    "driver_id,driver_id,nric\n1,2",
    'driver_id,nric\n1,a"b\n2,"c"d"e\n3,x\ry\r',
]
EDGE_CASE_CSV += [
    f"driver_id,car_type\n1,{value}\n"
    for value in ("3001.5", "bus", " +3001.00 ", "3e3", 2**63, -(2**63), " ")
]
EDGE_CASE_CSV += [
    "a,b,c,d,e,f,NA\n 1 ,.5,TRUE, true,9223372036854775808,1e5\n-2,3.,false,true,1,inf\n"
]


def awkward_tables(seed=0):
    return _TestDataGenerator(seed).tables()


class _TestDataGenerator(Random):
    def __init__(self, seed):
        super().__init__(seed)
        birth_dates = ["01-02-1980", "01-02-1980", "1-2-1980", "29-02-2000"]
        self.people = [
            (f"S{number:07}A", self.choice(birth_dates)) for number in range(1, 130)
        ]

    def tables(self):
        row_ids = [-(2**62), -5, 2**62, 2**62 + 1, *self.sample(range(5000), 440)]
        rules = [
            ("wide", "TAXI", None, TDVL),
            ("wide", "TAXI", None, TDVL),
            ("wide", "TAXI", 3001, BDVL),
        ]
        rules += [
            ("wide", "DELIVERY", None, PDVL),
            ("it's narrow", "PRIVATE_HIRE", 1001, PDVL),
            ("", "TAXI", None, ""),
        ]
        ranks = [
            ("wide", "Under Review", 1),
            ("wide", "Expired", 1),
            ("wide", "Revoked", 0),
            ("wide", "Revoked", 5),
        ]
        ranks += [("wide", "Valid", 9), ("without rules", "Revoked", 1)]
        return {
            "drivers": [{"row_id": row_id, **self.account()} for row_id in row_ids],
            "registry_responses": self.with_copies(
                [self.response(number) for number in range(1200)]
            ),
            "portal_pages": self.with_copies(
                [self.page(number) for number in range(300)]
            ),
            "roster_changes": self.with_copies(self.changes()),
            "roster_files": [self.upload(number) for number in range(60)],
            "sealed_files": list(self.archive()),
            "eligibility_rules": [
                dict(
                    zip(
                        ("policy_name", "driver_type", "car_type", "licence_type"), rule
                    )
                )
                for rule in rules
            ],
            "status_ranks": [
                dict(zip(("policy_name", "licence_status", "status_rank"), rank))
                for rank in ranks
            ],
        }

    def mostly(self, default, alternatives, probability=0.1):
        return self.choice(alternatives) if self.random() < probability else default

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def identity(self):
        nric, birth_date = self.mostly(
            self.choice(self.people), [PLACEHOLDER_IDENTITY], 0.35
        )
        return {
            "nric": self.mostly(nric, EDGE_CASE_NRICS),
            "birth": self.mostly(birth_date, EDGE_CASE_DATES),
        }

    def instant(self):
        """Return a timestamp near a month, week, hour or burst boundary."""
        day = self.choice(
            [
                (2025, 12, 31),
                (2026, 2, 1),
                (2026, 4, 1),
                (2026, 5, 31),
                (2026, 6, 1),
                (2026, 6, 14),
                (2026, 6, 15),
            ]
        )
        minutes = self.choice([-10, 0, 0, 3, 5, 10, 20, 31, 60, 65, 120, 180])
        offset = timedelta(minutes=minutes, microseconds=self.mostly(0, [-1, 1], 0.3))
        return datetime(*self.mostly(day, [(2026, 7, 1)], 0.02), tzinfo=UTC) + offset

    def account(self):
        return {
            "driver_id": self.mostly(self.randrange(400), [None, -1, 7, 7]),
            "driver_name": self.choice(NAMES),
            **self.identity(),
            "type": self.mostly(
                self.choice(["TAXI", "PRIVATE_HIRE", "HOURLY_RENTAL"]),
                [None, "taxi", "DELIVERY", "TAXI' OR '1'='1"],
            ),
            "car_type": self.choice([None, 1001, 1001, 3001]),
            "vl_expiry_date": self.mostly(self.choice(EXPIRIES[:4]), EDGE_CASE_DATES),
            "phone": self.mostly(None, ["", "S0000001A", *map(str, range(80))], 0.3),
            "joined_on": self.choice(
                [
                    None,
                    date(1999, 12, 31),
                    date(2020, 1, 1),
                    date(2026, 1, 31),
                    date(2026, 3, 1),
                    date(2026, 7, 1),
                ]
            ),
        }

    def licences(self):
        expiries = [*EXPIRIES, *EXPIRIES[:2] * 4]
        count = self.mostly(self.randint(1, 5), [0, 60], 0.04)
        return [
            (
                self.choice(LICENCE_TYPES),
                self.choice(STATUSES),
                self.mostly(self.choice(expiries), [*EDGE_CASE_DATES, "🚕", "ｚ"], 0.2),
            )
            for _ in range(count)
        ]

    def response(self, number):
        fetched_at = self.instant()
        items = [
            dict(zip(("type", "status", "expiryDate"), licence))
            for licence in self.licences()
        ]
        payload = {
            "status": {"statusCode": 1},
            "vlInfos": items,
            **self.mostly({}, [{"requestRef": "a1"}], 0.5),
        }
        body = json.dumps(
            payload, separators=self.mostly((",", ":"), [(", ", ": ")], 0.3)
        )
        body = self.mostly(body, EDGE_CASE_BODIES, 0.25)
        if fetched_at.month in (2, 6) and fetched_at.hour in (1, 2):
            body = self.mostly(body, ["Down for maintenance"], 0.5)
        return {
            "response_id": number,
            **self.identity(),
            "fetched_at": fetched_at,
            "stored_at": fetched_at
            + timedelta(seconds=self.choice([0, 1, 3600, 3600.000001, 20 * 86400])),
            "http_status": self.choice([200, 200, 502, None]),
            "latency_ms": self.mostly(self.randrange(2000), [None, 2**31 - 1]),
            "body": (
                EDGE_CASE_BODIES[number] if number < len(EDGE_CASE_BODIES) else body
            ),
        }

    def page(self, number):
        headers = self.sample(
            ["VL Type", "Status", "Expiry Date", "Notes"], self.choice([3, 4, 4, 4])
        )
        rows = [
            dict(zip(("VL Type", "Status", "Expiry Date"), licence))
            for licence in self.licences()
        ]

        def render_cell(text):
            markup = escape(text or self.choice(["", "N/A"]))
            return f"<td>{self.mostly(markup, [f'<b>&nbsp;{markup} </b><br>', markup.replace(' ', ' \n ')], 0.3)}</td>"

        table_rows = [
            headers,
            *([row.get(header) for header in headers] for row in rows),
        ]
        table = "".join(
            f"<tr>{''.join(map(render_cell, cells))}</tr>" for cells in table_rows
        )
        html = self.mostly(
            f'<div id="license-results"><table>{table}</table></div>',
            EDGE_CASE_PAGES,
            0.2,
        )
        html = EDGE_CASE_PAGES[number] if number < len(EDGE_CASE_PAGES) else html
        return {
            "capture_id": number,
            **self.identity(),
            "fetched_at": self.instant(),
            "html": html,
        }

    def changes(self):
        changes = []
        hot_key_states = [self.account() | {"driver_id": 7} for _ in range(2)]
        for change_id in range(300):
            change_kind = self.choice(["insert", "update", "update", "delete"])
            changed_at = self.instant()
            state = self.mostly(
                self.account() | {"driver_id": self.randrange(350, 450)},
                hot_key_states,
                0.35,
            )
            changes.append(
                {
                    "change_id": change_id,
                    "change_kind": change_kind,
                    "changed_at": changed_at,
                    "stored_at": changed_at + timedelta(days=self.choice([0, 0, 20])),
                    **(
                        {"driver_id": state["driver_id"]}
                        if change_kind == "delete"
                        else state
                    ),
                }
            )
        return changes

    def csv_text(self, rows, columns):
        def format_field(value):
            text = "" if value is None else str(value)[:40]
            return (
                '"' + text.replace('"', '""') + '"'
                if set(text) & set('",\r\n') or self.random() < 0.1
                else text
            )

        columns = self.sample(columns, len(columns) - self.mostly(0, [1], 0.2))
        lines = [
            ",".join(map(format_field, values))
            for values in [
                columns,
                *([row.get(name) for name in columns] for row in rows),
            ]
        ]
        return (
            self.mostly("", ["\N{BYTE ORDER MARK}"])
            + self.choice(["\n", "\r\n", "\n\n"]).join(lines)
            + self.choice(["", "\n"])
        )

    def upload(self, number):
        base_rows = [
            {
                "driver_id": driver_id,
                "nric": f"S{driver_id:07}A",
                "car_type": self.choice([3001, "3001.0"]),
            }
            for driver_id in range(6)
        ]
        rows = [
            self.mostly(row, [self.account() | {"driver_id": row["driver_id"]}], 0.3)
            for row in base_rows
        ]
        text = self.csv_text(
            self.choices([*rows, self.account()], k=self.randrange(9)),
            [*ROSTER_COLUMNS, "notes"],
        )
        return {
            "file_id": number,
            "channel": self.choice(
                ["north", "north", "North", "south", "", f"depot-{number}"]
            ),
            "file_name": "drivers.csv",
            "uploaded_at": self.instant(),
            "csv_text": EDGE_CASE_CSV[number] if number < len(EDGE_CASE_CSV) else text,
        }

    def archive(self):
        def make_file_row(path, token):
            return {"file_path": path, "modified_at": self.instant(), "token": token}

        def encrypt_csv(rows, columns):
            return make_token(
                self.csv_text(rows, columns).encode(), iv=self.randbytes(16)
            )

        for run, shards in [
            ("complete", range(40)),
            ("partial run", [0, 1, 1, 5, 39, 40]),
        ]:
            remarks = [None, "Error", "Revoked", "Mismatched expiry"]
            rows = [
                self.account()
                | {"remarks": self.choice(remarks), "NRIC": "other", "": "x"}
                for _ in range(50)
            ]
            yield make_file_row(f"{run}/drivers.csv", encrypt_csv(rows, ROSTER_COLUMNS))
            for job_index, shard in enumerate(shards):
                columns = [
                    *ROSTER_COLUMNS,
                    "expiry",
                    "remarks",
                    *self.sample(["source", "NRIC", "", "file_path", "a.`b`"], 1),
                ]
                name = f"licence_check_Mar_{shard:0{self.choice([1, 3])}}.csv"
                yield make_file_row(
                    f"{run}/job_{job_index}/{name}",
                    encrypt_csv(rows[2 * shard : 2 * shard + 2], columns),
                )
        content = b"driver_id,nric,remarks\n1,S0000001A,Revoked\n"
        valid_token = make_token(content)
        tokens = [
            make_token(content, KEYS["old"]),
            make_token(content, KEYS["next"]),
            make_token(content, bytes(32)),
        ]
        tokens += [
            "",
            "====",
            content.decode(),
            valid_token[:-4],
            valid_token + "\n",
            valid_token.rstrip("="),
            "h" + valid_token[1:],
            valid_token[:76],
        ]
        tokens += [
            valid_token[:50]
            + ("A" if valid_token[50] != "A" else "B")
            + valid_token[51:],
            make_token(b"x" * 16, pad=False),
        ]
        tokens += [
            make_token(b"nric\n\xff"),
            make_token(b"nric\n\xed\xa0\x80"),
            *(make_token(text.encode()) for text in EDGE_CASE_CSV[1:]),
        ]
        for number, token in enumerate(tokens):
            yield make_file_row(f"damaged/licence_check_Apr_{number}.csv", token)
            yield make_file_row(f"damaged/{number}/drivers.csv", token)
        edge_case_paths = [
            "licence_check.csv",
            "drivers.csv",
            "odd/licence_check_99999999999999999999.csv",
            "odd/licence_check_x.csv",
        ]
        edge_case_paths += [
            "stray/licence_check_1.csv.bak",
            "stray/LICENCE_CHECK_1.CSV",
            "stray/licence_check/1.csv",
            "stray/old_drivers.csv",
        ]
        yield from (make_file_row(path, valid_token) for path in edge_case_paths)
