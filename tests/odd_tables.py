"""Synthetic edge-case source tables, including deliberately malformed CSV lines.

Values are sampled from short lists to produce many nulls, ties, duplicate rows and duplicate keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from random import Random

_IDS = [None, -1, 2**40, *range(1, 40)]
_CUSTOMER_NUMBERS = [None, "", " ", " K1", "k2", *(f"K{n}" for n in range(1, 30))]
_NAMES = [
    None,
    "",
    " ",
    "Ada",
    " Ada ",
    "\tAda",
    "ada",
    "Émile",
    "Ａ",
    "😀",
    'A "B", C',
    "a\\",
]
_CODES = [
    None,
    "",
    "M",
    " m ",
    "F",
    "f",
    "S",
    "s ",
    "R",
    "T",
    "M\t",
    "Male",
    " female",
    "X",
]
_DATES = [None, date(1900, 1, 1), date(1924, 1, 1), date(1987, 6, 5), date(1997, 1, 1)]
_DATES += [date(2006, 12, 31), date(2007, 1, 1), date(2026, 1, 1), date(2026, 1, 2)]
_PRODUCTS = [f"P{n}" for n in range(1, 16)]
_RAW_KEYS = [None, "", "AA-B", "AA-BB-", "aa-bb-P1"]
_RAW_KEYS += [
    f"{code}-{number}" for code in ("AA-BB", "CC-DD") for number in _PRODUCTS[:4]
]
_RAW_KEYS += [
    f"{('EE-FF', 'GG-HH', 'ZZ-ZZ')[i % 3]}-{n}" for i, n in enumerate(_PRODUCTS[4:])
]
_START_TIMESTAMPS = [
    None,
    datetime(2021, 1, 1),
    datetime(2021, 1, 1, 9, 30),
    datetime(2021, 1, 2),
]
_START_TIMESTAMPS += [
    datetime(2023, 3, 26, 2, 30),
    datetime(2024, 2, 29),
    datetime(2025, 6, 1, 23, 59, 59),
]
_ORDERS = [None, "", " O1", *(f"O{n}" for n in range(60))]
_INTEGER_DATES = [
    None,
    0,
    -20240101,
    2024011,
    202401011,
    20230229,
    20241301,
    20240100,
    20251131,
]
_INTEGER_DATES += [15821010, 18991231, 19000101, 20500101, 20500102, 99991231]
_INTEGER_DATES += [
    20210101,
    20210102,
    20221231,
    20230101,
    20230326,
    20231215,
    20240115,
] * 3
_INTEGER_DATES += [20240228, 20240229, 20241231, 20250115, 20250601, 20251231] * 3
_AMOUNTS = [None, 0, -5, 1, 5, 7, 100, 100, 2500, 5000, 45000]
_QUANTITIES = [None, 0, -2, -1, 1, 1, 1, 2, 3]
_COUNTRIES = [
    None,
    "",
    "  ",
    "US",
    " usa",
    "DE",
    "de\t",
    "Germany",
    "germany",
    "n/a",
    "Île, X",
]
_FIELDS = [
    "",
    '""',
    "7",
    '"7"',
    "-0",
    "+7",
    " 7",
    "7.0",
    "9" * 19,
    "x",
    '"a,b"',
    '"a""b"',
    '5" x',
]
_FIELDS += [
    '"',
    '"a"b',
    "2024-02-29",
    "2023-02-29",
    "2024-1-1",
    "2024-01-01 24:00:00",
    "é" * 51,
]
_VALID_LINES = {
    "cust_info": [
        "7,K7, Ada ,,m,f,2026-06-01",
        '77,"K,1","","a""b",S,M,',
        ",K3,,,,,2020-01-01",
    ],
    "prd_info": [
        "1,AA-BB-P1,Tent,5,M,2022-01-01,",
        '2,EE-FF-P99,7" Pan,,,2021-01-01 09:30:00,',
    ],
    "sales_details": ["O1,P1,7,20250101,0,-1,10,2,5", '"O2","",,"20251131",,,,"0",-3'],
    "loc_a101": ["K-1,US", f"K-2,{'é' * 50}"],
    "cust_az12": ["NASK1,1990-01-01,F", "K2,,"],
    "px_cat_g1v2": ["AA_BB,Camping,Tents,Yes"],
    "unknown": ["1,2,3"],
}


def generate_edge_case_tables(
    seed: int = 0, lines: int = 400
) -> dict[str, list[tuple]]:
    """Generate all six source tables and an upload, with `lines` order lines plus duplicates."""
    rng = Random(seed)

    def generate_rows(count: int, *column_values: Sequence) -> list[tuple]:
        rows = [tuple(map(rng.choice, column_values)) for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    prefixed_ids = [
        *_CUSTOMER_NUMBERS,
        *(f"NAS{number}" for number in _CUSTOMER_NUMBERS[1:]),
        "nasK1",
        "NASNASK1",
    ]
    hyphenated_ids = [
        number and number.replace("K", "K-") for number in _CUSTOMER_NUMBERS
    ] + ["-K-3", "K–4"]
    costs = [None, 0, -1, 99, 100, 500, 501, 1000, 1001]
    product_keys = [None, "", " P1", "p1", "P99", *_PRODUCTS]
    return {
        "crm_cust_info": generate_rows(
            60, _IDS, _CUSTOMER_NUMBERS, _NAMES, _NAMES, _CODES, _CODES, _DATES[:3]
        ),
        "crm_prd_info": generate_rows(
            60,
            _IDS,
            _RAW_KEYS,
            _NAMES,
            costs,
            _CODES,
            _START_TIMESTAMPS,
            _START_TIMESTAMPS,
        ),
        "crm_sales_details": generate_rows(
            lines,
            _ORDERS,
            product_keys,
            _IDS,
            *[_INTEGER_DATES] * 3,
            _AMOUNTS,
            _QUANTITIES,
            _AMOUNTS,
        ),
        "erp_cust_az12": generate_rows(35, prefixed_ids, _DATES, _CODES),
        "erp_loc_a101": generate_rows(35, hyphenated_ids, _COUNTRIES),
        "erp_px_cat_g1v2": [
            ("AA_BB", " Camping ", "Tents", "yes"),
            ("CC_DD", "camping", "Öfen\t", None),
            ("EE_FF", "Cycling", " ", " No"),
            ("EE_FF", "Cycling", " ", " No"),
            ("GG_HH", None, None, ""),
            ("aa_bb", "Lower", "case", "Yes"),
            (None, "Lost", "Found", "No"),
        ],
        "stage_csv_lines": _generate_edge_case_upload(rng),
    }


def _generate_edge_case_upload(rng: Random) -> list[tuple]:
    rows = []
    for extract, valid_lines in _VALID_LINES.items():
        for file_name in (f"{extract}_1.csv", f"{extract}_2.csv"):
            lines = ["\ufeffHEADER", *valid_lines, *valid_lines]
            if extract != "cust_info":
                lines += [
                    "",
                    valid_lines[0] + ",",
                    *(_corrupt_line(valid_lines[0], rng) for _ in range(40)),
                ]
            rows += [
                (file_name, line_no, extract, line)
                for line_no, line in enumerate(lines, 1)
            ]
    return rows


def _corrupt_line(line: str, rng: Random) -> str:
    fields = line.split(",")
    fields[rng.randrange(len(fields))] = rng.choice(_FIELDS)
    return ",".join(fields)
