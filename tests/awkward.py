"""Small edge-case tables: nulls, empty strings, ties, duplicates, orphan keys and band boundaries.

All names, handles and tasting notes are synthetic, and the malformed records are intentional.
"""

from __future__ import annotations

import codecs
import gzip
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reviewlake.schemas import INPUT_SCHEMAS, REVIEW_COLUMNS

WORDS = (
    "red wine with dark fruit Cherry cherry notes silky SILKY elegant harsh dull not never tannins"
    " crème brûlée 13.5% 果香 full-bodied pinot void"
).split()
EDGE_CASE_NOTES = [
    None,
    "",
    " \t\r\n",
    "?!",
    "void",
    "Not silky.",
    "not not harsh",
    'a\r\nb\nc. "d", e\\',
]
COLUMN_VALUES = {
    "country": ["France"] * 6 + ["france", "France ", "Ünland", "", None],
    "designation": ["Old Vines", "c", "bc", "", None],
    "points": [None, 0, 79, 80, 85, 89, 90, 90, 90, 92, 92, 100, 101, 950],
    "price": [
        None,
        None,
        -1,
        0,
        10,
        11,
        14,
        15,
        20,
        21,
        29,
        30,
        30,
        50,
        51,
        74,
        75,
        7000,
    ],
    "province": ["North", "North", "Nort", "", None],
    "region_1": ["Hill", "hHill", "", None],
    "region_2": ["Coast", "", None],
    "taster_name": ["Ana", "Bo", "", None],
    "taster_twitter_handle": ["@ana", "@bo", "", None],
    "title": ["One", 'Two, "2"', "", None],
    "variety": ["Pinot Noir"] * 4 + ["PINOT NOIR blend", "ab", "a", "", None],
    "winery": ["Clos"] * 8
    + ["clos ", "Clo's", "Close", "Closer", "Ælm", "🍷", "￮", "", None],
}
START_TIME = datetime(2025, 2, 20, 10, 59)


def _generate_note(rng: Random) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(EDGE_CASE_NOTES)
    sentences = (
        " ".join(rng.choices(WORDS, k=rng.randint(1, 6)))
        for _ in range(rng.choice([1, 1, 2, 3, 40]))
    )
    return "".join(
        sentence + rng.choice([". ", "!\n", "?", ""]) for sentence in sentences
    )


def review(rng: Random) -> dict:
    row = {name: rng.choice(values) for name, values in COLUMN_VALUES.items()}
    return row | {
        "id": rng.choice([None, *range(60)]),
        "description": _generate_note(rng),
    }


def _format_csv_field(rng: Random, value: object) -> str:
    if value is None:
        return rng.choice(["", "NULL", "null", '"NULL"', '"null"'])
    if isinstance(value, int):
        return rng.choice(
            [f"{value}", f"{value}.49", f"{value}.5", f'"{value}"', f"{value:+}"]
        )
    if not value or set(value) & set(',"\r\n') or rng.random() < 0.2:
        return '"' + value.replace('"', '""') + '"'
    return value


def generate_csv_file(
    rng: Random, rows: list[dict], malformed_rate: float = 0.0
) -> bytes:
    lines = [rng.choice(["\ufeffid,country", "", "row_id"]) + ",rest"]
    for row in rows:
        fields = [_format_csv_field(rng, row.get(name)) for name in REVIEW_COLUMNS]
        if rng.random() < malformed_rate:
            invalid_number = rng.choice(
                ["$12", "N/A", " 7", "1e3", "7.", ".5", '""', "9" * 19, "٣"]
            )
            index = rng.choice([0, 4, 5])
            corrupted = [*fields[:index], invalid_number, *fields[index + 1 :]]
            fields = rng.choice(
                [fields[:2], fields[:13], [*fields, ""], ["x"], corrupted, corrupted]
            )
        lines.append(",".join(fields))
    for _ in range(2):
        lines.insert(rng.randint(1, len(lines)), "")
    return rng.choice(["\n", "\r\n"]).join(lines).encode()


def _generate_landing_files(rng: Random) -> list[dict]:
    files = {
        f"day {day}+a%20[b].csv": generate_csv_file(
            rng, [review(rng) for _ in range(30)], 0.3
        )
        for day in range(6)
    }
    files["copy.csv.gz"] = gzip.compress(next(iter(files.values())))
    without_bom = generate_csv_file(rng, [review(rng)]).removeprefix(codecs.BOM_UTF8)
    files["blank-first.csv"] = b"\r\n\n" + without_bom
    for name in ("_x.csv", ".y 100%.csv", "a 10:30.csv", "escaped~%41'.csv"):
        files[name] = without_bom
    commas = b"," * 13
    records = [
        b"header",
        b"\r1" + commas,
        b"2" + commas + b'"W\r"',
        b"3" + commas + b'"\r"\r',
        b"\r\r",
    ]
    files["returns.csv"] = b"\n".join(
        [*records, b"4" + b"," * 21_000, b"5" + commas + b"W\r\r\n"]
    )
    files |= {
        "empty.csv": b"",
        "empty.csv.gz": gzip.compress(b""),
        "header.csv": b"id,country\n",
    }
    return [
        {
            "file_name": name,
            "landed_at": datetime(2025, 4, 8 + day, 11, 30),
            "file_bytes": content,
        }
        for day, (name, content) in enumerate(files.items())
    ]


def _generate_star(rng: Random) -> dict[str, list[dict]]:
    def generate_dimension(
        key_column: str, count: int, **source_columns: str
    ) -> list[dict]:
        keys = [*range(1, count), 2**63 - 1]
        return [
            {key_column: k}
            | {n: rng.choice(COLUMN_VALUES[s]) for n, s in source_columns.items()}
            for k in keys
        ]

    countries = ["France", "Ünland", None, "France", ""]
    regions = generate_dimension(
        "region_key", 16, province="province", region_1="region_1", region_2="region_2"
    )
    facts = [
        {
            "review_key": rng.randint(1, 400),
            "wine_key": rng.choice([None, 99, 1, 1, 1, 1, 2**63 - 1, *range(1, 40)]),
            "taster_key": rng.choice([None, 99, *range(1, 6)]),
            "region_key": rng.choice([None, 99, *[1] * 10, *range(1, 16)]),
            "price": rng.choice([-0.0, *COLUMN_VALUES["price"][:-1]]),
            "points": rng.choice(COLUMN_VALUES["points"]),
            "description": _generate_note(rng),
            "review_title": rng.choice(COLUMN_VALUES["title"]),
        }
        for _ in range(500)
    ]
    return {
        "dim_country": [
            {"country_key": k, "country_name": n} for k, n in enumerate(countries, 1)
        ],
        "dim_region": [
            r | {"country_key": [1, 2, 3, 4, 5, 99, None][i % 7]}
            for i, r in enumerate(regions)
        ],
        "dim_taster": generate_dimension(
            "taster_key",
            7,
            taster_name="taster_name",
            taster_twitter="taster_twitter_handle",
        ),
        "dim_wine": generate_dimension(
            "wine_key",
            40,
            variety="variety",
            winery="winery",
            designation="designation",
        ),
        "fact_wine_review": facts + facts[:40] + facts[:1] * 15,
    }


def _generate_search_requests() -> list[dict]:
    def build_request(
        query="dark cherry wine", limit=7, columns=("ID", "PRICE", "ID"), **kwargs
    ) -> str:
        return json.dumps(
            {"query": query, "limit": limit, "columns": columns, **kwargs}
        )

    country_filter = {"@eq": {"COUNTRY": "France"}}
    price_filter = {"@lte": {"PRICE": 29.5}}
    payloads = [
        build_request(),
        build_request("SILKY silky", 40, ["DESCRIPTION", "REGION_2"]),
        build_request(
            "crème 果香",
            filter={
                "@and": [
                    country_filter,
                    {"@and": [price_filter, {"@gte": {"POINTS": 90}}]},
                ]
            },
        ),
        build_request(filter={"@and": []}),
        build_request(
            filter={"@and": [country_filter, {"@eq": {"COUNTRY": "Ünland"}}]}
        ),
        build_request(filter={"@eq": {"WINERY": ""}}),
        build_request(filter={"@eq": {"POINTS": 90.5}}),
        build_request("harsh", 10**30, filter={"@gte": {"PRICE": -1e300}}),
        build_request("void"),
        build_request("?"),
        build_request(limit=0),
        build_request(filter={"@lte": {"COUNTRY": "France"}}),
        "{",
        None,
    ]
    return [
        {"request_id": i, "request_json": payload} for i, payload in enumerate(payloads)
    ]


def _generate_analyst_requests() -> list[dict]:
    country_filter = {"dimension": "country_name", "equal_to": "France"}
    request_specs = [
        (["winery"], [country_filter], 3, "avg_points", 4),
        (["variety", "designation", "variety"], None, None, "review_count", None),
        ([], [], None, "avg_price", None),
        ([], [country_filter, country_filter], None, "avg_price", 1),
        (
            ["province"],
            [country_filter, country_filter | {"equal_to": "Ünland"}],
            None,
            "avg_price",
            None,
        ),
        (["province"], [country_filter | {"equal_to": None}], None, "avg_price", None),
        (
            ["region_1", "country_name"],
            [{"dimension": "winery", "equal_to": ""}],
            0,
            "avg_price",
            9,
        ),
        (
            ["region_2"],
            [{"dimension": "winery", "equal_to": "Clos"}, country_filter],
            1,
            "avg_points",
            None,
        ),
        (["winery"], [], None, "avg_points", 0),
        ([None], [], None, "avg_points", None),
        (["winery"], [None], None, "avg_points", None),
        (["winery"], [], None, None, None),
        (None, None, None, None, None),
    ]
    columns = INPUT_SCHEMAS["analyst_requests"].names
    questions = [None, "", "Who is rated best in france?"]
    return [
        dict(zip(columns, (i, questions[i % 3], *spec)))
        for i, spec in enumerate(request_specs)
    ]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    load_times = [
        START_TIME + timedelta(hours=h, minutes=m)
        for h, m in [(0, 0), (24, 0), (48, 1), (49, 1)]
    ]
    load_times += [
        datetime(2025, 3, 1),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 10, 3, 0, 0, 1),
    ]
    bronze = [
        review(rng)
        | {"load_id": rng.randint(1, 9), "loaded_at": rng.choice(load_times)}
        for _ in range(300)
    ]
    bronze += bronze[:30] + [bronze[0] | {"description": "Dark cherry wine."}] * 12
    changed_rows = rng.choices(bronze[:40] + [review(rng) for _ in range(40)], k=150)
    changes = [
        row
        | {
            "change_id": change_id,
            "changed_at": datetime(2025, 4, rng.randint(1, 4)),
            "change_action": rng.choice(["INSERT", "DELETE"]),
            "is_update": rng.random() < 0.5,
        }
        for change_id, row in enumerate(changed_rows)
    ]
    dq_log = [
        {
            "run_ts": datetime(2025, 3, 20) + timedelta(hours=12 * rng.randint(0, 30)),
            "check_name": rng.choice(["a", "A", "fact_price_null_rate"]),
            "layer": "SILVER",
            "metric_value": rng.choice([None, float("nan"), -1.0, 0.5, 3.0]),
            "threshold": 0.0,
            "status": rng.choice(["PASS", "PASS", "FAIL"]),
        }
        for _ in range(70)
    ]
    polarities = {"silky": 1, "elegant": 1, "harsh": -1, "dull": -1, "never": -1}
    lexicon = [
        {
            "term": term,
            "polarity": polarities.get(term, 0),
            "is_negator": term in ("not", "never"),
            "embedding": [0.0 if term == "void" else rng.gauss(0, 1) for _ in range(6)],
        }
        for term in [
            *polarities,
            "not",
            "red",
            "dark",
            "cherry",
            "crème",
            "果香",
            "void",
            "unused",
        ]
    ]
    star_tables = _generate_star(rng)
    facts_from_bronze = [
        row | {"review_key": 7, "region_key": 1, "review_title": row["title"]}
        for row in bronze
    ]
    star_tables["fact_wine_review"] += facts_from_bronze[:25]
    return star_tables | {
        "bronze_reviews": bronze,
        "bronze_changes": changes,
        "landing_files": _generate_landing_files(rng),
        "dq_log": dq_log + dq_log[:5],
        "lexicon": lexicon,
        "search_requests": _generate_search_requests(),
        "analyst_requests": _generate_analyst_requests(),
    }


def write(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
