"""A portfolio made up for the tests, with deliberately corrupted values and very hot keys.

One person, one company code, one client id, one name and one feed record each hold about a third
of their table.
"""

import random
from datetime import date, timedelta
from functools import cache

from tests.support import advance, utc_timestamp

HOT_PERSON, HOT_CODE, HOT_CLIENT = 0, "G1", 7
HOT_TEXTS = ("JUAN", None, "Ruiz", "González", "LEON")
PERSONS = [*range(-2, 400), 2**40, 2**63 - 1, -(2**63)]
CODES = [
    *(f"G{number}" for number in range(60)),
    "g1",
    "G1 ",
    "gé",
    "GE",
    "",
    " ",
    'a"b,c',
    "𝄞",
]
EDGE_CASE_DATES = [
    *(
        "",
        " ",
        "31/02/2021",
        "29/02/2021",
        "29/02/2020",
        "29/02/1900",
        "05/03/21",
        "2021-03-05",
    ),
    *(
        "0/1/2021",
        "1/13/2021",
        "1/1/0000",
        "1/1/0001",
        "10/10/1582",
        "31/12/9999",
        "001/1/2021",
    ),
    *(
        " 3/5/2021 ",
        "\t3/5/2021",
        "3/5/2021\n",
        "3/5/2021x",
        "+3/5/2021",
        "٣/٥/٢٠٢١",
        "3/ 5/2021",
    ),
    *("01/01/2000", "1/1/2000", "14/05/2021", "15/05/2021", "30/12/2011"),
    *("13/02/2021", "14/02/2021", "12/08/2021", "13/08/2021"),
]
EDGE_CASE_AMOUNTS = [0, -100, "0.01", "-0.50", 3, "9999999999999.99"]
GIVEN_NAMES = [
    "JUAN",
    "Juan",
    "juán ",
    "Sanjuana",
    "JUANA",
    "Maribel",
    "José Juan",
    "",
    "A|B",
    "A",
]
SURNAMES = [
    *(
        "Martínez",
        "MARTINEZ",
        "martinez ",
        "MARTINES",
        "López",
        "LOPEZ",
        "LOPES",
        "LOPEZZ",
        "OPEZ",
    ),
    *(
        "Ruiz",
        "RUIZ",
        "González",
        "GONZALEZ",
        "Pérez",
        "Ramírez",
        "Juárez",
        "Muñoz",
        "MUNOZ",
    ),
    *(
        "Belmarán",
        "TORVEDO",
        "de María y Campos",
        "D’León",
        "D'LEON",
        '"Ruiz", hijo',
        "",
    ),
    *("two\nlines", "car\rriage", "NULL", "𝄞A", "𝄞"),
]
CITIES = [
    "LEON",
    "León",
    " LEON",
    "LEON ",
    "León de las Peñas",
    "Villa León",
    "Puebla",
    "",
]
TAX_IDS = [
    *(
        "ABC010101AB1",
        '"abc 010101 ab1"',
        "ÑBC&010101AB1",
        "ABC-010101-AB1",
        "ABC010101AB1\n",
    ),
    *("ABC\xa0010101AB1", "AB010101AB1", '" "', "", None),
]
NUMBER_TEXTS = [
    *(
        "",
        " ",
        "\\N",
        " 12 ",
        "+5",
        "-5",
        "--5",
        "12.345",
        "-0.005",
        "5.",
        ".5",
        ".",
        "1.2.3",
    ),
    *(
        "1,250.50",
        "$800",
        "1e3",
        "0x10",
        "١٢",
        "12\t",
        "NaN",
        "0" * 45 + "7",
        "1." + "4" * 45,
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "9999999999999.994",
        "9999999999999.995",
    ),
]
FIELD_TEXTS = [
    "",
    " ",
    "\\N",
    "\\\\N",
    " \\N",
    '"a;b"',
    '"a,b"',
    "Peña’€",
    "a\rb",
    "ñ" * 300,
]


@cache
def awkward_portfolio() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table in a data folder."""
    generator = _EdgeCaseGenerator(random.Random(11))
    disbursements = [generator.advance() for _ in range(3600)] + [
        generator.advance()
    ] * 400
    feed = generator.feed([generator.advance() for _ in range(1500)])
    notice_candidates = [row[2:] for row in feed[::5]] + disbursements[::20]
    notices = generator.feed(
        [generator.notice(generator.pick(notice_candidates)) for _ in range(900)]
    )
    # Add notices exactly on and just outside both bounds of a feed record's 60-day window.
    for i, (days, micros) in enumerate([(0, 0), (0, -1), (60, 0), (60, 1)]):
        recorded_at = feed[0][1] + timedelta(days, microseconds=micros)
        notices.append((-1 - i, recorded_at, *advance(*feed[0][2:6], "1/7/2022", 5)))
    return {
        "disbursements": disbursements,
        "client_records": [generator.client() for _ in range(2700)],
        "companies": [generator.company() for _ in range(90)],
        "issuers": [(None,) * 6, ("E", "Émisora", "", "AA", None, "aa")] * 2,
        "disbursement_feed": feed,
        "writeoff_notices": notices,
        "client_feed": generator.feed([generator.client(most=700) for _ in range(400)]),
        "disbursement_lines": generator.lines(";", "tndndn"),
        "client_lines": generator.encoded_lines(",", "nttttt"),
        "company_lines": generator.encoded_lines(";", "tttt"),
        "issuer_lines": generator.encoded_lines(";", "tttttt"),
    }


class _EdgeCaseGenerator:
    def __init__(self, source: random.Random):
        self.source = source
        self.pick = source.choice

    def sometimes(self, probability, value, default):
        return value if self.source.random() < probability else default

    def date_text(self):
        day = date(2020, 10, 1) + timedelta(self.source.randrange(540))
        return self.sometimes(0.15, self.pick(EDGE_CASE_DATES), f"{day:%d/%m/%Y}")

    def amount(self):
        return self.sometimes(
            0.1, self.pick(EDGE_CASE_AMOUNTS), self.source.randrange(1, 30) * 50
        )

    def advance(self):
        person_id = self.sometimes(1 / 3, HOT_PERSON, self.pick(PERSONS))
        assigned_code = CODES[(person_id + self.sometimes(0.01, 1, 0)) % len(CODES)]
        shared_code = self.sometimes(0.6, HOT_CODE, self.pick(CODES[:20]))
        return advance(
            shared_code if person_id % 4 == 0 else assigned_code,
            person_id,
            self.date_text(),
            self.amount(),
            self.sometimes(0.3, self.date_text(), self.pick(["", None])),
            self.sometimes(0.12, self.amount(), self.pick([0, None])),
        )

    def notice(self, row):
        code = self.sometimes(0.05, "nowhere", self.pick([row[0], row[0].lower()]))
        return advance(
            code, *row[1:4], self.date_text(), self.pick([None, 0, 25, 50, 75])
        )

    def client(self, most=450):
        borrower_id = self.pick([*PERSONS[:2], *PERSONS[-2:], *range(0, most, 2)])
        non_borrower_id = self.sometimes(0.1, None, self.source.randrange(2000, 4000))
        client_id = self.pick([HOT_CLIENT, borrower_id, non_borrower_id])
        text_fields = (
            self.pick(GIVEN_NAMES),
            self.pick([None, "", " ", "Juan"]),
            self.pick(SURNAMES),
            self.pick([None, *SURNAMES]),
            self.pick(CITIES),
        )
        return (client_id, *self.sometimes(1 / 3, HOT_TEXTS, text_fields))

    def company(self):
        return (
            self.sometimes(0.1, HOT_CODE, self.pick([None, *CODES])),
            self.pick(["Activo", "ACTIVO", "Activo ", "Inactivo", "", None]),
            self.pick(
                ["Acme", "ACMÉ", "acme ", "Peñón", "PENON", "Sur", "Norte", "", None]
            ),
            self.pick(TAX_IDS),
        )

    def feed(self, rows):
        """Build shuffled feed records with ids, tied timestamps and duplicate deliveries."""
        start = utc_timestamp("2022-04-01")
        records = [
            (record_id, start + timedelta(hours=self.source.randrange(400) * 6), *row)
            for record_id, row in enumerate(rows)
        ]
        records += self.source.sample(records, len(rows) // 10) + records[:1] * (
            len(rows) // 2
        )
        self.source.shuffle(records)
        return records

    def field(self, field_type):
        if field_type == "n":
            return self.sometimes(
                0.4, self.pick(NUMBER_TEXTS), str(self.source.randrange(200))
            )
        default = (
            self.date_text().replace("\n", "")
            if field_type == "d"
            else self.pick(SURNAMES[:20])
        )
        return self.sometimes(0.3, self.pick(FIELD_TEXTS), default)

    def line(self, delimiter, field_types):
        num_fields = self.sometimes(0.1, self.source.randrange(1, 9), len(field_types))
        text = delimiter.join(
            self.field(field_type) for field_type in (field_types * 2)[:num_fields]
        )
        text = self.sometimes(0.05, self.pick(["", "  ", "\t", "\r", delimiter]), text)
        return text + self.pick(["", "\r"])

    def lines(self, delimiter, field_types):
        line_counts = {"long.csv": 400, "short.csv": 30, "header_only.csv": 1}
        return [
            (file_name, i + 1, self.line(delimiter, field_types))
            for file_name, line_count in line_counts.items()
            for i in range(line_count)
        ]

    def encoded_lines(self, delimiter, field_types):
        text_lines = self.lines(delimiter, field_types)
        encoded = [
            (*location, line.encode("cp1252", "replace"))
            for *location, line in text_lines
        ]
        return [
            *encoded,
            ("bytes.csv", 2, delimiter.encode() + bytes(range(0x80, 0x100))),
        ]
