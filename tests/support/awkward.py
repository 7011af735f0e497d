"""Generate a small dataset in which nearly every row is an edge case.

Values are sampled from small pools, so duplicate keys, tied timestamps and nulls are common.
All names and addresses, and the deliberately corrupted response bodies and files, are synthetic.
"""

import json
from datetime import date, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa

from tests.brute_force.fields import FIELDS, MIRROR_TABLES
from tests.support.files import archive, make_delimited_bytes, workbook
from tests.support.tables import NOW, schema_of, write_tables

BLANK_VALUES = [None, "", " "]
TEXTS = [
    "plain",
    "Office\nManager",
    ' "quoted", \\ back\r\nslash ',
    "\ttab\u00a0",
    "😀 ${x}",
    "0",
    "null",
    "a\rb",
]
COMPANIES = [
    *"Red Fox Ltd|red fox ltd|The Red Fox (UK) Limited|Fox Red|Ｒｅｄ Ｆｏｘ|Smith & Co.|Smith and Company".split(
        "|"
    ),
    *"North Star Foods|North Star Foodz| NORTH STAR FOODS|Blue Hill Farm|Farm Blue Hill Inc|Hill Blue Farm".split(
        "|"
    ),
    *"The Company Ltd|Ltd|ООО Ромашка|Ромашка ЗАО|Cafe\u0301 Noir|Café Noir SA|Café Noir\t".split(
        "|"
    ),
    *"AB|ab ab|ab ab c|!!!|--?".split("|"),
    *"𠀀𠀁 Trading|𠀀𠀁 Trading Co|￦ Trading|Deep Sea Oil Works|Deep Sea Oyl Works|deep sea oil works ".split(
        "|"
    ),
]
FIRST_NAMES = [
    "Ann",
    "ann ",
    "Dr. Ann",
    "Ann Lee",
    "A",
    "Ross",
    "Ｊｏ",
    "Jo",
    "Zoe\u0308",
    "Zoë",
    "Mary-Jane",
]
LAST_NAMES = [
    "Ross",
    "Lee Ross",
    "ROSS",
    "Ann",
    "O'Neil",
    "ONeil\u00a0",
    "Lord",
    "Rosse",
    "￦",
    "😀",
]
EMAILS = [
    "ann@a.example",
    " ANN@a.example",
    "ann@b.example",
    "jo@b.example\n",
    "@a.example",
    "no-at",
    "\t",
]
PHONES = [
    "+44 20-7123",
    "+44(20)7123",
    "44 20 7123",
    "12345",
    "000000",
    "x1 2 3 4 5 6",
    "٠١٢٣٤٥٦",
]
REMOTE_IDS = [f"R{i}" for i in range(30)]
STATUSES = [
    "synced",
    "synced",
    "pending",
    "modified",
    "conflict",
    "error",
    "Synced",
    None,
]
OFFSETS = (0, 1e-6, 300, 600, 5400, 5400.000001, 5399.5, 86400, 86401, 400 * 86400)
TIMES = [NOW - timedelta(seconds=seconds) for seconds in OFFSETS]
BAD_BODIES = [
    None,
    "",
    "502 Bad Gateway",
    '{"data":[{"id":"R1"',
    '{"code":"BUSY"}',
    '{"data":{}}',
    "[]",
    '{"data":[]} x',
]
SCRAPERS = [
    "website_contact",
    "pronet_company",
    "pronet_people",
    "snaps",
    "pals",
    "maps",
]
LINKS = [
    *(
        "https://pronet.example/a",
        "HTTP://WWW.Pals.Example:8080/b c",
        "https://u@c.example",
        "https://abc.example/d",
    ),
    *(
        "https://x.example/?to=snaps.example",
        "https://snaps.example.x.example",
        "https://m.snaps.example#e",
    ),
    "https://chirp.example/f",
]

VALUES_BY_TYPE = {
    "string": TEXTS + BLANK_VALUES,
    "int32": [None, 0, 1, 3, 8, 2_000_000_000],
    "bool": [None, True, False],
    "double": [None, 0.0, 1.5, 20.25, 300.0],
    "decimal128(15, 2)": [
        None,
        Decimal("0.00"),
        Decimal("5.00"),
        Decimal("-12.50"),
        Decimal("9999999999999.99"),
    ],
    "decimal128(5, 2)": [None, Decimal("5.00"), Decimal("100.00")],
    "date32[day]": [None, date(2025, 2, 28), date(1500, 1, 1)],
    "timestamp[us, tz=UTC]": [None, *TIMES],
}
VALUES_BY_COLUMN = {
    **dict.fromkeys(
        [
            "source_id",
            "account_id",
            "contact_id",
            "parent_account_id",
            "parent_source_id",
        ],
        REMOTE_IDS + BLANK_VALUES * 3,
    ),
    **dict.fromkeys(
        ["account_name", "company", "company_name"], COMPANIES + BLANK_VALUES
    ),
    **dict.fromkeys(
        ["email", "contact_email"],
        EMAILS + BLANK_VALUES + [f"p{i}@c.example" for i in range(8)],
    ),
    **dict.fromkeys(["record_id", "sync_job_id"], [None, *range(-2, 25)]),
    "first_name": FIRST_NAMES + BLANK_VALUES,
    "last_name": LAST_NAMES + BLANK_VALUES,
    "phone": PHONES + BLANK_VALUES + [f"555 01{i:02}" for i in range(40)] + ["1" * 51],
    "stage": ["Closed Won", "Closed Lost", "closed won", *BLANK_VALUES],
    "lead_status": ["Qualified", "Junk", "qualified", None],
    "sync_status": STATUSES,
    "sync_version": [None, 1, 7],
    "deleted_at": [None] * 7 + TIMES[-1:],
    "table_name": [*MIRROR_TABLES, "leads", "leads", "quotes"],
    "custom_fields": [
        *(
            None,
            "{",
            "{}",
            '{"Pronet":null,"pronet":"x"}',
            '{"pronet":" p ","Snaps":""}',
            '{"Pals":"q"} x',
            "[1]",
        ),
        '{"snaps":"s","Region":"old","Score":[1,null]}',
    ],
}


class RawNumber(str):
    """A JSON number literal that is serialized verbatim."""


JSON_VALUES = {
    "text": [
        *TEXTS,
        *BLANK_VALUES,
        RawNumber("1.50"),
        RawNumber("1e3"),
        True,
        '{"id":"no lookup"}',
        {"id": "R1", "name": "Named"},
    ]
    + [{"id": "R2", "name": ""}, {"name": None}],
    "money": [
        None,
        "",
        5,
        RawNumber("5.00"),
        RawNumber("1.005"),
        "-2.675",
        RawNumber("64680000.99"),
        RawNumber("1E+2"),
    ],
    "percent": [None, 0, 100, "5", RawNumber("99.999")],
    "int": [None, "", 0, 3, "8", -1, RawNumber("3.0")],
    "bool": [None, "", True, False, "true"],
    "date": [None, "", "2025-02-28", "1500-01-01"],
    "time": [None, "", "2025-06-30T23:55Z"]
    + [
        ts.astimezone(timezone(timedelta(hours=hours))).isoformat()
        for ts in TIMES
        for hours in (0, 5.5, -8)
    ],
}
BAD_JSON_VALUES = {
    "text": ["😀" * 101, "x" * 501],
    "money": ["n/a", " 5", RawNumber("1e13"), True, "9999999999999.995"],
    "percent": [-1, RawNumber("100.01"), 1000],
    "int": ["1-5", RawNumber("1.5"), 2**31],
    "bool": ["yes", 1],
    "date": ["2025-02-30", "2025", "2025-02-28T00:00:00Z"],
    "time": ["not set", "2025-06-30T10:00:00", "2025-06-31T10:00:00Z"],
}
EDGE_CASE_CELLS = [
    "-5",
    "7.0",
    " 7",
    "1e3",
    "TRUE",
    "yes",
    "0",
    ".5",
    "1,5",
    "12\n",
    "99999999999999999999",
]


def to_json(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(
                f"{json.dumps(key)}: {to_json(member)}" for key, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(to_json, value)) + "]"
    return (
        str(value)
        if isinstance(value, RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


class EdgeCaseGenerator(Random):
    def rows(self, table: str, n_rows: int, **overrides: list) -> list[dict]:
        key_field, *other_fields = schema_of(table)
        pools = {
            f.name: overrides.get(f.name)
            or VALUES_BY_COLUMN.get(f.name)
            or VALUES_BY_TYPE[str(f.type)]
            for f in other_fields
        }
        records = [
            {key_field.name: i - 2}
            | {name: self.choice(pool) for name, pool in pools.items()}
            for i in range(n_rows)
        ]
        return self.sample(records, n_rows)

    def some_of(self, pools: dict[str, list], probability: float = 0.7) -> dict:
        return {
            key: self.choice(pool)
            for key, pool in pools.items()
            if self.random() < probability
        }

    def several(self, factory, sizes=(0, 1, 2, 3, 6)) -> list:
        return [factory() for _ in range(self.choice(sizes))]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 5)

    def value(self, field_type: str):
        return self.choice(
            (BAD_JSON_VALUES if self.random() < 0.03 else JSON_VALUES)[field_type]
        )

    def record(self, table: str):
        record = {
            field.remote: self.value(field.kind)
            for field in FIELDS[table]
            if self.random() < 0.85
        }
        record["id"] = self.choice([*REMOTE_IDS, "new-1", "new-2", 12345, None, ""])
        custom_values = [
            None,
            "",
            "0",
            RawNumber("2.50"),
            RawNumber("-0"),
            False,
            [1, None],
            {"a": {"b": None}},
            '":1.50,',
        ]
        record |= self.some_of(
            dict.fromkeys(
                ["$editable", "Site.Code", "Größe", "ID", "it's"], custom_values
            ),
            0.3,
        )
        return self.choice([record] * 30 + [None, "text", []])

    def email(self):
        counts = [None, "", 0, RawNumber("0.0"), "0", 2, "3", False] * 5 + ["many"]
        timestamps = JSON_VALUES["time"] + ["not set"]
        senders = [None, "", {}, "s@a.example", {"email": "o@a.example"}, "l" * 300]
        recipients = [
            [],
            ["a@a.example", "b@a.example"],
            [{"email": "c@a.example"}, "d@a.example"],
            "e@a.example",
            None,
        ]
        return self.some_of(
            {
                **dict.fromkeys(
                    ["message_id", "id"],
                    [*REMOTE_IDS, None, "", 0, 77, "k" * 101, "k" * 102],
                ),
                **dict.fromkeys(
                    [
                        "Subject",
                        "subject",
                        "Bounce_Reason",
                        "Bounce_Type",
                        "source",
                        "Category",
                    ],
                    TEXTS + BLANK_VALUES + ["😀" * 501],
                ),
                **dict.fromkeys(
                    [
                        "No_of_Opens",
                        "open_count",
                        "Open_Count",
                        "No_of_Clicks",
                        "Click_Count",
                    ],
                    counts,
                ),
                **dict.fromkeys(
                    [
                        "Sent_On",
                        "Date_Sent",
                        "first_open",
                        "Last_Opened",
                        "Modified_Time",
                    ],
                    timestamps,
                ),
                **dict.fromkeys(["Sender", "from", "From"], senders),
                **dict.fromkeys(["Sent_To", "to"], recipients),
                "status": [None, [], [{"type": "sent"}, {"type": "opened"}]],
                "Status": ["Sent", ""],
                "Created_Time": [
                    None,
                    "2010-01-01T00:00:00+01:00",
                    "2009-12-31T23:00:00-01:00",
                    timestamps[5],
                ],
                "Entity_Id": [None, "", "R1", {"id": "R2"}, 5],
                "Module": [None, "", "LEADS"],
            }
        )

    def pages(self) -> list[dict]:
        modules = [
            "Accounts",
            "Contacts",
            "Leads",
            "Deals",
            "Emails",
            "Emails",
            "leads",
        ]
        pages = self.rows(
            "record_pages",
            160,
            module_name=modules,
            fetched_at=TIMES[:3],
            parent_module=[None, "Contacts"],
        )
        for page in pages:
            table = page["module_name"].lower()
            records = self.several(
                self.email
                if table == "emails"
                else lambda table=table: self.record(table)
            )
            body = self.choice(
                [{"data": records}] * 3
                + [{"data": None, "email_related_list": records}]
            )
            page["body"] = (
                self.choice(BAD_BODIES) if self.random() < 0.15 else to_json(body)
            )
        quotes_body = to_json(
            {"data": [{"id": "Q1", "Subject": "Offer", "Grand_Total": 5}, {"id": "Q2"}]}
        )
        return self.with_copies(pages) + [
            {
                "page_id": 999,
                "module_name": "Quotes",
                "fetched_at": NOW,
                "body": quotes_body,
            }
        ]

    def module_pages(self) -> list[dict]:
        modules = ["Quotes", "Sales_Orders", "Invoices", "invoices"]
        pages = self.rows("module_pages", 60, module_name=modules, fetched_at=TIMES[:3])
        for page in pages:
            records = self.several(
                lambda page=page: self.record(page["module_name"].lower())
            )
            page["body"] = (
                self.choice(BAD_BODIES)
                if self.random() < 0.15
                else to_json({"data": records})
            )
        invoices_body = to_json(
            {"data": [{"id": "long", "Subject": "😀" * 300}, {"id": "nameless"}]}
        )
        extra_page = {
            "page_id": 999,
            "module_name": "Invoices",
            "fetched_at": NOW,
            "body": invoices_body,
        }
        return [*self.with_copies(pages), extra_page]

    def logged_values(self) -> str | None:
        values = [
            None,
            "",
            "7",
            7,
            RawNumber("7.0"),
            RawNumber("1e3"),
            True,
            "true",
            [7],
            {"a": 1},
            '":1.50,',
        ]
        return self.choice(
            [to_json(self.some_of(dict.fromkeys(["a", "A", "b.c"], values)))] * 40
            + BAD_BODIES
        )

    def cell(self, field_type: str) -> str:
        value = (
            self.choice(EDGE_CASE_CELLS)
            if self.random() < 0.1 and field_type not in ("date", "time")
            else self.value(field_type)
        )
        return (
            "" if value is None else value if isinstance(value, str) else to_json(value)
        )

    def grid(
        self, columns: dict[str, str | list[str]], column_fraction: float
    ) -> list[list[str]]:
        header = self.sample(list(columns), max(2, int(column_fraction * len(columns))))
        specs = [columns[name] for name in header]
        rows = self.several(
            lambda: [
                self.cell(spec) if isinstance(spec, str) else self.choice(spec)
                for spec in specs
            ]
        )
        return [header] + [
            self.choice([row] * 12 + [row[:-1], [*row, "surplus"]]) for row in rows
        ]

    def export_grid(self, table: str) -> list[list[str]]:
        columns = {
            header: field.kind for field in FIELDS[table] for header in field.headers
        }
        return self.grid(
            columns
            | dict.fromkeys(["Record Id", "Id"], [*REMOTE_IDS, "new-3", ""])
            | {"Region": "text"},
            0.8,
        )

    def upload_grid(self, target_table: str) -> list[list[str]]:
        if target_table == "leads":
            emails = [*EMAILS, "", *(f"u{i}@d.example" for i in range(12))]
            text_columns = dict.fromkeys(
                [
                    "First Name",
                    "first_name",
                    "LASTNAME",
                    "Company",
                    "phone",
                    "Id",
                    "Shoe",
                ],
                "text",
            )
            return self.grid(
                text_columns
                | {
                    "E-Mail": emails,
                    "Annual Revenue": "money",
                    "number-of-employees": "int",
                },
                0.8,
            )
        columns = {
            "ID": ["1", "7.0", "-2147483648", ""],
            "2024": ["2147483647", "5"],
            "Rows": ["9223372036854775808", "1"],
            "%": ["1.5", "-0.25", "3"],
            "Opted In?": ["TRUE", "false", ""],
            "Site-Code": ["2025-01-02", "1/2/2025"],
            "Site Code": ["2025-01-02", "x"],
            "Größe": TEXTS,
            "Group": [""],
            "created at": ["y" * 256, "z"],
            "n" * 70: ["1e3"],
        }
        return self.grid(columns, 0.9)

    def files(self) -> list[dict]:
        files = self.rows(
            "landed_files",
            90,
            kind=["export", "upload"],
            landed_at=TIMES[:3],
            file_bytes=[b""],
        )
        for file in files:
            is_export = file["kind"] == "export"
            target_table = self.choice(
                MIRROR_TABLES
                if is_export
                else ["leads", "leads", "Fair 2025", "fair-2025", "Select"]
            )
            grids = [
                (self.export_grid if is_export else self.upload_grid)(target_table)
                for _ in range(2)
            ]
            extension = self.choice(
                ["csv", "CSV", "zip"] if is_export else ["csv", "tsv", "xlsx", "XLSX"]
            )
            content = {
                "csv": make_delimited_bytes(
                    grids[0], ",", self.choice(["\n", "\r\n"]), self.random() < 0.5
                ),
                "tsv": make_delimited_bytes(grids[0], "\t"),
                "zip": archive(
                    {
                        "b.csv": make_delimited_bytes(grids[0]),
                        "about.txt": "x,y",
                        "a.csv": make_delimited_bytes(grids[1], bom=True),
                    }
                ),
                "xlsx": workbook(
                    [row[: len(grids[0][0])] for row in grids[0]], self.random() < 0.5
                ),
            }[extension.lower()]
            if self.random() < 0.1:
                content = content[: len(content) // 2] + b"\xff"
            file |= {
                "target_table": target_table,
                "file_name": f"my.file.{extension}",
                "file_bytes": content,
            }
        return files

    def fair_lists(self) -> list[dict]:
        columns = {
            " Company Name ": [*COMPANIES, "", "n" * 256],
            "Yearly Spend ($)": "money",
            "ID": "int",
        }
        columns |= dict.fromkeys(
            ["Company Name", "Visit Date", "description", "Annual Revenue", "phone"],
            "text",
        )
        metadata = {
            "kind": "upload",
            "target_table": "Trade Fair 2025",
            "file_name": "fair.csv",
            "landed_at": NOW,
        }
        contents = (
            make_delimited_bytes(self.grid(columns, 0.9), bom=True) for _ in range(12)
        )
        return [
            metadata | {"file_id": file_id, "file_bytes": content}
            for file_id, content in enumerate(contents, 1000)
        ]

    def sales_documents(self) -> dict[str, list[dict]]:
        names = [*TEXTS, "", "😀" * 255]
        foreign_keys = REMOTE_IDS[10:] + BLANK_VALUES * 3
        subjects = [*names, None, "n" * 256]
        statuses = ["Delivered", "Delivered", "Cancelled", "cancelled", None]
        stages = ["Confirmed", "Closed Won", "Confirmed ", None]
        return {
            "quotes": self.rows("quotes", 80, subject=subjects, quote_stage=stages),
            "sales_orders": self.rows(
                "sales_orders",
                50,
                sales_order_name=names,
                subject=subjects,
                quote_id=foreign_keys,
                status=statuses,
            ),
            "invoices": self.rows(
                "invoices",
                50,
                invoice_name=names,
                sales_order_id=foreign_keys,
                status=statuses,
                due_date=[None, date(2025, 6, 30), date(2025, 7, 1)],
            ),
        }

    def staged_changes(self) -> list[dict]:
        changes = self.rows(
            "staged_changes",
            400,
            change_type=["update", "update", "enrich", "create", "delete"],
            review_status=["approved"] * 4 + ["pending", None],
            push_status=["pushed", "failed", "pending", None],
        )
        field_types = {field.column: field.kind for field in FIELDS["leads"]}
        field_types |= {"id": "int", "Phone": "text", "converted": "bool"}
        for change in changes:
            proposed_data = {
                column: self.value(field_type)
                for column, field_type in field_types.items()
                if self.random() < 0.15
            }
            is_object = self.random() >= 0.05
            change["proposed_data"] = (
                to_json(proposed_data)
                if is_object
                else self.choice(["[]", "5", "{", "null"])
            )
        return changes

    def reply_body(self, endpoint: str):
        dates = [None, "", "2020-01-31", "2020-02-30", "soon"]
        if endpoint in SCRAPERS:
            values = [
                None,
                "",
                5,
                {"url": "https://pals.example"},
                *(f"v{i}" for i in range(14)),
            ]
            array_fields = dict.fromkeys(["emails", "phones", "phoneNumbers"], values)
            array_fields |= dict.fromkeys(["links", "socialLinks"], LINKS + values[:4])

            def make_item():
                return self.some_of(
                    {
                        key: [None, "text", self.choices(pool, k=2)]
                        for key, pool in array_fields.items()
                    }
                )

            return self.choice(
                [{"error": "none"}]
                + [self.several(make_item, (0, 1, 3, 25)) + [None]] * 8
            )
        if endpoint == "push":
            push_result = self.some_of(
                {
                    "status": ["success"] * 4 + ["error"],
                    "details": [{"id": "made"}, {"id": 9}, {}],
                },
                0.9,
            )
            return self.choice(
                [{"data": [push_result]}] * 6
                + [{"data": []}, {"status": "success"}, []]
            )
        if endpoint == "profile":
            address_fields = dict.fromkeys(
                [
                    "address_line_1",
                    "address_line_2",
                    "locality",
                    "region",
                    "postal_code",
                ],
                TEXTS + BLANK_VALUES,
            )
            addresses = [None, self.some_of(address_fields, 0.4)]
            company_fields = {
                "company_name": COMPANIES,
                "company_status": TEXTS,
                "sic_codes": [None, [], ["1", "2"]],
            }
            return self.some_of(
                company_fields | {"registered_office_address": addresses}, 0.8
            )
        item_fields = dict.fromkeys(
            ["name", "status", "officer_role", "kind", "category", "description"],
            TEXTS + BLANK_VALUES,
        )
        item_fields |= dict.fromkeys(
            ["appointed_on", "resigned_on", "notified_on", "ceased_on", "date"], dates
        )
        item_fields |= {
            "title": COMPANIES + BLANK_VALUES,
            "company_number": [f"C{i}" for i in range(12)],
        }
        return self.some_of(
            {
                "items": [
                    self.several(
                        lambda: self.some_of(item_fields, 0.9), (0, 2, 7, 7, 55)
                    )
                ]
            },
            0.9,
        )

    def replies(self) -> list[dict]:
        endpoints = (
            ["push"] * 8
            + ["search"] * 3
            + "profile officers controllers filings charges insolvency".split()
        )
        responses = self.rows(
            "service_replies",
            700,
            endpoint=endpoints + SCRAPERS,
            table_name=[*MIRROR_TABLES, "accounts", "accounts", None],
            record_id=[None, *range(-2, 40)],
            company_number=[None, *(f"C{i}" for i in range(12))],
            called_at=TIMES[:3],
            http_status=[200] * 6 + [500, None],
        )
        for response in responses:
            response["body"] = (
                self.choice(BAD_BODIES)
                if self.random() < 0.15
                else to_json(self.reply_body(response["endpoint"]))
            )
        return responses

    def events(self) -> list[dict]:
        start = pa.scalar("2024-01-08").cast(pa.timestamp("us")).as_py()
        timestamps = [
            None,
            *(start + timedelta(hours=hours) for hours in (-1, 0, 1, 23, 24, 2000)),
        ]
        values = [None, 1.0, 2.5, float("nan"), float("inf"), float("-inf")]
        return self.rows(
            "events",
            60,
            ts=timestamps,
            user_id=[None, 1, 2, 3],
            event_type=[None, "error", "click"],
            value=values,
        )


def write_edge_case_tables(folder: Path, seed: int) -> Path:
    generator = EdgeCaseGenerator(seed)
    visit_ids = [*BLANK_VALUES[:2], *(f"V{i}" for i in range(80))]
    job_statuses = [
        "pending",
        "running",
        "completed",
        "completed",
        "completed_with_errors",
        "failed",
        None,
    ]
    tables = dict(
        accounts=generator.rows(
            "accounts", 50, account_name=COMPANIES + BLANK_VALUES[1:]
        ),
        contacts=generator.rows("contacts", 70),
        leads=generator.rows("leads", 110),
        deals=generator.rows("deals", 60, deal_name=TEXTS + BLANK_VALUES[1:]),
        prospects=generator.rows(
            "prospects", 70, sync_status=["new", "new", "inserted", None]
        ),
        record_pages=generator.pages(),
        visit_feed=generator.with_copies(
            generator.rows("visit_feed", 300, source_id=visit_ids, fetched_at=TIMES[:3])
        ),
        landed_files=generator.files(),
        staged_changes=generator.staged_changes(),
        change_log=generator.rows(
            "change_log",
            600,
            record_id=[0] * 15 + [*range(-3, 20)],
            processing_status=["conflict", "conflict", "error", "synced", None],
            conflict_resolution=["local_wins", "remote_wins", None],
        ),
        sync_jobs=generator.rows(
            "sync_jobs",
            60,
            job_type=["upload", "push", "bulk_pull"],
            direction=["pull", "push", None],
            status=job_statuses,
        ),
        service_replies=generator.replies(),
        events=generator.with_copies(generator.events()),
    )
    tables["landed_files"] += generator.fair_lists()
    tables |= generator.sales_documents() | {"module_pages": generator.module_pages()}
    for entry in tables["change_log"]:
        entry |= {
            "new_values": generator.logged_values(),
            "change_type": generator.choice(["updated"] * 6 + ["deleted", None]),
        }
    return write_tables(folder, **tables)
