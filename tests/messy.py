"""Generate random source tables with a high proportion of edge cases.

All names, numbers and addresses are synthetic test data, and some text is deliberately malformed.
"""

import random
from datetime import datetime
from decimal import Decimal

SKEWED_PERSON_ID = 7
PERSON_IDS = [-(2**40), -5, 0, *range(1, 150), 2**62]

TIMES = [
    None,
    datetime(1901, 1, 1),
    datetime(2015, 3, 8, 2, 30),
    datetime(2016, 6, 30, 23, 59, 59, 999999),
    datetime(2016, 7, 1),
    datetime(2016, 7, 8),
    datetime(2016, 10, 1),
    datetime(2017, 1, 1),
    datetime(2017, 1, 1, 0, 0, 1),
    datetime(2019, 5, 5, 12),
]
TEXT = [
    None,
    "",
    " ",
    "a,b",
    'a "b"',
    '"',
    "x\ny",
    "x\r\ny",
    "\r",
    "back\\",
    '\\"',
    "NULL",
    " é ",
]
TERMS = [None, "", "201510", "201520", "201610", "201630", "201710", "20x"]
SEQUENCE_NUMBERS = [None, -1, 1, 1, 2, 2, 3, 4, 5, 2**40]
CODES = [None, "", *"0123456789P", "05", "p", "5 ", "VFOR", "vfor"]
SCHOOLS = [None, "", "H77777", "h1", *(f"H{n}" for n in range(16))]

LABELS = {
    "RACE": {
        "0": "None",
        "1": "One",
        "2": None,
        "3": "Three",
        "5": "Five",
        "6": "Six",
        "7": "Old",
    },
    "SCHOOL": {
        "H1": "Unknown",
        "H2": "UNKNOWN",
        "H3": "",
        "H4": "North, High",
        "4": "Not a race",
    },
}

COLUMN_VALUES = {
    "study_cohort": {"study_id": [None, *range(200)]},
    "person_names": {
        "first_name": [
            None,
            "",
            " ",
            "Ann",
            "ANN ",
            "Anna",
            "Hannah",
            "Zoé",
            "Zoe\u0301",
            "𠮷",
        ],
        "middle_name": TEXT,
        "last_name": [
            None,
            "",
            " ",
            "Lee",
            " lee",
            "Le",
            "Leeds",
            "O'Lee, Jr.",
            "Ñu",
            "ñU",
            "N/A",
        ],
        "change_ind": [None, None, None, "", " ", "N", "I"],
        "activity_date": TIMES,
    },
    "person_bio": {
        "name_suffix": [None, "", "Jr."],
        "ssn": [None, "", "12345", "900000001\n", "900-00-0002", *["000000000"] * 12]
        + [f"9000000{n:02}" for n in range(70)],
        "birth_date": TIMES[:2] + [datetime(1996, 2, 29), datetime(1996, 2, 29, 13)],
        "sex": [None, "", "M", "F", "M", "F", "m", "N"],
        "marital_code": [None, "", "S", "M", "D", "S "],
        "citizen_code": [None, "", "Y", "Y", "N", "N", "U", "y"],
        "citizen_ind": [None, "Y"],
        "ethnicity_code": [
            None,
            "",
            "1",
            "1",
            "1",
            "2",
            "2",
            "02",
            "2.0",
            " 2 ",
            "2.4",
            "H",
            "12",
        ],
    },
    "visas": {
        "seq_no": SEQUENCE_NUMBERS,
        "visa_type": [None, "", "PR", "PR", "PR", "F1", "pr"],
        "expire_date": [None, *TIMES[-4:]],
        "activity_date": TIMES,
    },
    "account_txns": {
        "detail_code": [None, "", "EX21", "EX21", "EX21", "ex21", "TUIT"],
        "amount": [
            None,
            *map(Decimal, ["0", "0.01", "100", "-100", "-100", "9999999999.99"]),
        ],
        "term_code": TERMS,
        "effective_date": TIMES,
        "activity_date": TIMES,
    },
    "person_codes": {
        "code_type": [
            "RACE",
            "RACE",
            "RACE",
            "VETERAN",
            "VETERAN",
            "ATTRIBUTE",
            "race",
            "",
        ],
        "code": CODES,
        "term_code": TERMS,
        "activity_date": TIMES,
    },
    "high_schools": {
        "school_code": SCHOOLS,
        "graduation_date": [None, None, *TIMES],
        "diploma_code": [None, "STD"],
        "admit_code": [None, "", "GRAD", "6SEM", "GED", "OTHR", "grad"],
        "activity_date": TIMES,
    },
    "student_terms": {
        "term_code": [*TERMS, *TERMS[2:] * 2],
        "residency_code": [None, "", "1", "1", "1", "B", "2", "6", "M", "m", "1 ", "Z"],
        "activity_date": TIMES,
    },
    "addresses": {
        "addr_type": [None, "", "PR", "PR", "PR", "MA", "MA", "BI", "pr"],
        "seq_no": SEQUENCE_NUMBERS,
        "line1": [*TEXT, *["1 Hall"] * 30, " 1 OAK", *(f"{n} Oak" for n in range(12))],
        "line2": TEXT,
        "line3": TEXT,
        "city": [None, "Ely", "ely"],
        "state_code": [None, "", "QM", "qm", "QA", "QA "],
        "zip": [None, "", "00501", "00501", "00501-1234", "0050", "00501\n", "W1 2"],
        "county_code": [None, "001"],
        "nation_code": [None, "", "US", "us", "XQ"],
        "activity_date": TIMES,
    },
    "phones": {
        "phone_type": [None, "PR", "PR", "MA", "MA", "CELL"],
        "seq_no": SEQUENCE_NUMBERS,
        "area_code": [None, "", "000", "555", "(555)"],
        "phone_number": [None, "", "0000000", "555-0100", "٥٥٥٠١٠٠"]
        + [f"55501{n:02}" for n in range(12)],
        "unlisted_ind": [None, None, "", "N", "N", "Y", "n", " "],
        "phone_ext": [None, "1"],
        "country_code": [None, "1"],
        "activity_date": TIMES,
    },
    "emails": {
        "email": [None, "", "@", "a@", "nobody", "a@b@campus.example.edu"]
        + ["none@example.com"] * 20
        + [
            f"{name}{n}@{domain}"
            for name in ("É", " é")
            for n in range(40)
            for domain in (
                "Campus.Example.EDU",
                "campus.example.edu ",
                "sub.campus.example.edu",
            )
        ],
        "status_ind": [None, "A", "A", "A", "I", "a"],
        "preferred_ind": [None, "Y", "Y", "N"],
        "activity_date": TIMES,
    },
}
ROW_COUNTS = {
    "study_cohort": 350,
    "person_names": 450,
    "visas": 250,
    "emails": 300,
    "person_codes": 1500,
}


def generate_messy_rows(seed=1):
    """Return rows by table name. One hot key gets about a third of each one-to-many table."""
    rng = random.Random(seed)

    def make_row(table, person_id=None):
        if person_id is None:
            person_id = (
                SKEWED_PERSON_ID if rng.random() < 1 / 3 else rng.choice(PERSON_IDS)
            )
        values = {
            column: rng.choice(choices)
            for column, choices in COLUMN_VALUES[table].items()
        }
        return {"person_id": person_id, **values}

    tables = {
        table: [make_row(table) for _ in range(ROW_COUNTS.get(table, 600))]
        for table in COLUMN_VALUES
    }
    for column, table in (("list_no", "study_cohort"), ("txn_id", "account_txns")):
        tables[table] = [
            {column: n, **values} for n, values in enumerate(tables[table])
        ]
    for table, rows in tables.items():
        if "activity_date" in COLUMN_VALUES[table]:
            rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    tables["person_bio"] = [
        make_row("person_bio", p) for p in PERSON_IDS if rng.random() < 0.9
    ]
    tables["code_labels"] = [
        {"code_type": code_type, "code": code, "description": description}
        for code_type, labels in LABELS.items()
        for code, description in labels.items()
    ]
    return tables
