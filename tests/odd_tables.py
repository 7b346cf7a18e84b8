"""Generate a small edge-case dataset that satisfies only the tables' minimum constraints. All values are synthetic.

Values are drawn from small pools so that ties, key collisions and boundary cases occur frequently.
"""

import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StringType, StructField, StructType

from fleetloom.dimension.schema import DIMENSION_SCHEMA
from fleetloom.operators.conform import FieldType
from fleetloom.operators.scd import OPEN_END_DATE
from fleetloom.sales.schema import SALES_SCHEMA
from fleetloom.stations import schema as stations
from fleetloom.vehicles import schema as vehicles
from tests.support import make_arrow_table

NEW_SCHEMA_COLUMNS = vehicles.SOURCE_COLUMNS[-10:]
TYPED_UPLOAD_COLUMNS = ("record_id", "ingest_timestamp")

SCHEMAS = {
    "station_drop_files": stations.FILE_SCHEMA,
    "station_landing": stations.LANDING_SCHEMA,
    "station_published": stations.PUBLISHED_SCHEMA,
    "vehicle_landing": vehicles.LANDING_SCHEMA,
    "vehicle_landing_early": StructType(
        [c for c in vehicles.LANDING_SCHEMA if c.name not in NEW_SCHEMA_COLUMNS]
    ),
    "vehicle_landing_text": StructType(
        [
            (
                vehicles.LANDING_SCHEMA[name]
                if name in TYPED_UPLOAD_COLUMNS
                else StructField(name, StringType())
            )
            for name in [*vehicles.LANDING_SCHEMA.names, "uploadnote"]
            if name != "co2"
        ]
    ),
    "vehicle_staging": vehicles.STAGING_SCHEMA,
    "vehicle_dimension": DIMENSION_SCHEMA,
    "fuel_sales": SALES_SCHEMA,
}

TIMES = [
    datetime(1900, 1, 1),
    datetime(2026, 3, 1),
    datetime(2026, 3, 8, 2, 30, 0, 120000),
    datetime(2026, 5, 1),
    datetime(2026, 7, 31, 23, 59, 59, 999999),
    datetime(2026, 8, 1),
    datetime(2026, 9, 1),
    datetime(2026, 10, 1),
]
DELAYS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(minutes=60, microseconds=1),
    timedelta(minutes=75),
]
VALUES_BY_TYPE = {
    FieldType.STRING: [None, "", " ", "a", "A", "é" * 129],
    FieldType.INT: [None, 0, -1, 7, 60, 2**31 - 1, -(2**31)],
    FieldType.EPOCH_MILLIS: [
        None,
        0,
        -1,
        1772323200123,
        -62135596800001,
        253402300799999,
        253402300800000,
        2**63 - 1,
    ],
    FieldType.TIMESTAMP: [None, *TIMES],
}
VALUES_BY_COLUMN = {
    "companyid": [None, "", "7", "7", "7", "7-2", " ", "😀", "～"],
    "code": [None, "", "7", "9", "2-9", "POOL", "POOL", "pool"],
    "companybrand": [
        None,
        " ",
        "Zündrak",
        " ZÜNDRAK ",
        "zundrak",
        "züdnrak",
        "zündraakk",
        "ab",
        "b",
        "xyz",
        "😀b",
    ],
    "chassisnumber": [
        None,
        "UNKNOWN",
        "ab-1",
        "AB 1",
        *(f"C{number}" for number in range(150)),
    ],
    "registrationnumber": [
        None,
        "TBD",
        "ab1",
        *(f"P-{number}" for number in range(900)),
    ],
    "vehicletype": [None, " ", "van ", "CAR", "Truck"],
    "powersupply": [None, " ", " electric", "PLUGIN_HYBRID", "DIESEL", "unknown"],
    "lastodometer": [None, 0, 1000, 14000, 14001, 15000, 2**31 - 1, -(2**31)],
}
DELIVERY_DATES = [
    *((2026, 3, day) for day in (1, 15, 29, 30)),
    *((2026, 5, 29), (2026, 5, 30), (2026, 7, 31), (2026, 8, 1), (26, 1, 1)),
    *(
        (2026, 2, 30),
        (None, 0, 0),
        (None, None, None),
        (2026, None, 1),
        (0, 1, 1),
        (2026, 13, -1),
    ),
]
UPLOAD_VALUES_BY_TYPE = {
    FieldType.INT: [
        *(None, "", " \t", "5", "\t5\n", "+7", "-0.5", "12.7", "12.0", "0012"),
        *("12,5", "1.2E+05", "2147483648", "٣"),
    ],
    FieldType.EPOCH_MILLIS: [
        None,
        " ",
        "0",
        " -1 ",
        "1.7723232E12",
        "1772323200123.0",
        "1e400",
        "NaN",
        "12d",
        "01/01/1970",
    ],
    FieldType.TIMESTAMP: [
        *(
            None,
            "",
            "2026",
            "2026-3",
            "2026-03-08 02:30:00",
            " 2026-03-01T10:20:30.5Z\t",
            "2026-03-01T00:20:30+02:00",
        ),
        *(
            "2026-03-01 23:50:00-03:30",
            "2026-02-30",
            "0000-00-00 00:00:00",
            "01/03/2026 10:00",
            "now",
            "10:20:30",
        ),
    ],
}

VENDOR_IDS = [None, " ", "v1", "V1", " V1", "V2", "V3", "V4 ", "V5", "😀", "～"]
ERP_NUMBERS = [None, " ", "0000", "001", "1", "2", "3 "]
STATION_NAMES = [None, "Ring", 'The "Old" Mill; North', "back\\slash\\", " é ", '"']
HEADERS = [
    ["vendor_station_id", "erp_station_number", "station_name", "sales_area"],
    ["STATION_NAME", "ERP_Station_Number", "vendor_station_id", "remark"],
    ["vendor_station_id", "station_name"],
    "erp_station_number;;vendor_station_id;vendor_station_id; sales_area;price.eur;ingest_day;fields".split(
        ";"
    ),
]
FOLDERS = [
    *(
        "year=2026/month=7/day=1",
        "year=2026/month=07/day=01/late copy",
        "year=2026/month=9/day=31",
    ),
    *("year=2026/month=10", "_sent/.old/10:30 %2F", "/../year=2026//month=8"),
    *(
        "year=26/month=9/day=2",
        "manual",
        "year=20261/month=123/day=4/year=1999",
        "a+b 100%/[x]{y}*#é'",
    ),
]


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    return write_dataset(
        output_dir,
        {
            "station_drop_files": _random_drop_files(rng),
            "station_landing": _with_duplicates(
                rng, [_random_station_row(rng) for _ in range(150)]
            ),
            "station_published": _with_duplicates(
                rng, [_random_station_row(rng) for _ in range(30)]
            ),
            "vehicle_landing": _with_duplicates(
                rng, [_random_landed_record(rng, record_id) for record_id in range(500)]
            ),
            "vehicle_landing_early": _with_duplicates(
                rng,
                [
                    _random_landed_record(rng, record_id)
                    for record_id in range(400, 520)
                ],
            ),
            "vehicle_landing_text": _with_duplicates(
                rng,
                [
                    _random_uploaded_record(rng, record_id)
                    for record_id in range(1000, 1080)
                ],
            ),
            "vehicle_staging": [
                _random_staged_row(rng, key)
                for key in [*_candidate_keys()[:-8], "new-1", "new-2"]
            ],
            "vehicle_dimension": _random_versions(rng),
            "fuel_sales": _with_duplicates(
                rng, [_random_sale(rng, sale_id) for sale_id in range(900)]
            ),
        },
    )


def write_empty_dataset(output_dir: Path) -> str:
    return write_dataset(output_dir, {name: [] for name in SCHEMAS})


def write_dataset(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_station_row(rng: random.Random) -> dict:
    valid_dates = [("2026", "07", day) for day in ("01", "02", "03", "07", "31")]
    malformed_dates = [
        (None, "00", "00"),
        ("", "07", "01"),
        ("2026", "09", "31"),
        ("2026", "7", "1"),
        ("2026", "a/b%", ""),
    ]
    return {
        "vendor_station_id": rng.choice([*VENDOR_IDS, ""]),
        "erp_station_number": rng.choice([*ERP_NUMBERS, ""]),
        "station_name": rng.choice(STATION_NAMES),
        "sales_area": rng.choice([None, "", "G1"]),
        "ingest_timestamp": rng.choice(TIMES),
        **dict(
            zip(
                ("ingest_year", "ingest_month", "ingest_day"),
                rng.choice(valid_dates * 3 + malformed_dates),
            )
        ),
    }


def _random_drop_files(rng: random.Random) -> list[dict]:
    texts = [
        "",
        "\N{BYTE ORDER MARK}",
        " \r\n\n",
        ";".join(HEADERS[0]),
        *(_random_file_text(rng) for _ in range(20)),
    ]
    return [
        {
            "file_path": f"{rng.choice(FOLDERS)}/list ({index}).csv",
            "arrived_at": rng.choice(TIMES[-3:]),
            "file_text": text,
        }
        for index, text in enumerate(texts + texts[2:7])
    ] + [
        {
            "file_path": f"year=2026/month=7/day=2/{name}",
            "arrived_at": TIMES[-1],
            "file_text": text,
        }
        for name, text in zip(
            ("sent.csv", "corrected/sent.csv", "corrected/new.csv", "plain.csv.gz"),
            texts[8:],
        )
    ]


def _random_file_text(rng: random.Random) -> str:
    def format_field(text: str) -> str:
        return (
            '"{}"'.format(text.replace('"', '""'))
            if set(text) & set(';"') or rng.random() < 0.2
            else text
        )

    def format_line(fields: list[str | None]) -> str:
        return ";".join(format_field(field or "") for field in fields)

    column_names = rng.choice(HEADERS)
    value_pools = {"vendor_station_id": VENDOR_IDS, "erp_station_number": ERP_NUMBERS}
    header = format_line(column_names)
    lines = [*rng.choice([[], ["", "  "]]), header]
    for _ in range(rng.randint(1, 14)):
        fields = [
            rng.choice(value_pools.get(name.lower(), STATION_NAMES))
            for name in column_names
        ]
        variants = [format_line(fields)] * 8 + [
            format_line(fields[:-1]),
            format_line([*fields, "surplus"]),
            "",
            " ",
            "\t",
            header,
        ]
        lines.append(rng.choice(variants))
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\N{BYTE ORDER MARK}"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )


def _random_landed_record(rng: random.Random, record_id: int) -> dict:
    return {
        "record_id": record_id,
        **{
            field.source: rng.choice(
                VALUES_BY_COLUMN.get(field.source, VALUES_BY_TYPE[field.kind])
            )
            for field in vehicles.SOURCE_FIELDS
        },
        "ingest_timestamp": rng.choice(
            [None, *(time + delay for time, delay in product(TIMES, DELAYS))]
        ),
        **dict(
            zip(
                ("ingest_year", "ingest_month", "ingest_day"),
                rng.choice(DELIVERY_DATES),
            )
        ),
    }


def _random_uploaded_record(rng: random.Random, record_id: int) -> dict:
    non_string_fields = [
        field
        for field in (*vehicles.SOURCE_FIELDS, *vehicles.DATE_FIELDS)
        if field.kind is not FieldType.STRING
    ]
    return _random_landed_record(rng, record_id) | {
        field.source: rng.choice(UPLOAD_VALUES_BY_TYPE[field.kind])
        for field in non_string_fields
    }


def _random_sale(rng: random.Random, sale_id: int) -> dict:
    times = [
        *TIMES,
        *(datetime(2026, 7, day) for day in (1, 2, 3, 7)),
        datetime(2026, 3, 15),
        datetime(2026, 5, 29),
    ]
    return {
        "sale_id": sale_id,
        "sold_at": rng.choice(
            [None, *(time + delay for time, delay in product(times, DELAYS))]
        ),
        "vendor_station_id": rng.choice([*VENDOR_IDS, "", "never listed"]),
        **{
            name: rng.choice(VALUES_BY_COLUMN[name])
            for name in vehicles.VEHICLE_KEY.parts
        },
        "quantity_milli": rng.choice([None, 0, -5, 7000, 7001, 60_001, 2**31 - 1]),
        "unit": rng.choice([None, "L", " l ", "KWH", "kWh", "KG"]),
        "amount_cents": rng.choice(VALUES_BY_TYPE[FieldType.INT]),
    }


def _candidate_keys() -> list[str | None]:
    pairs = product(VALUES_BY_COLUMN["companyid"], VALUES_BY_COLUMN["code"])
    composite_keys = {
        "-".join(part for part in pair if part is not None) for pair in pairs
    }
    return [key or None for key in sorted(composite_keys)]


def _random_staged_row(rng: random.Random, key: str | None) -> dict:
    """Generate a staging row for the given key.

    Most rows for a key share all attributes except the odometer, giving a mix of changed and unchanged versions.
    """
    attribute_rng = random.Random(f"{key} {rng.random() < 0.3}")
    staged_values_by_type = {
        **VALUES_BY_TYPE,
        FieldType.EPOCH_MILLIS: VALUES_BY_TYPE[FieldType.TIMESTAMP],
    }
    value_pools = {
        field.target: VALUES_BY_COLUMN.get(
            field.source, staged_values_by_type[field.kind]
        )
        for field in vehicles.SOURCE_FIELDS
    }
    return {
        "vehicle_key": key,
        **{name: attribute_rng.choice(pool) for name, pool in value_pools.items()},
        "last_odometer": rng.choice([None, 1000, 1000]),
        "last_modified_date": rng.choice([None, *TIMES]),
        "ingest_timestamp": rng.choice([None, *TIMES]),
    }


def _random_versions(rng: random.Random) -> list[dict]:
    return [
        _random_staged_row(rng, key)
        | {
            "last_modified_date": modified_at,
            "valid_from": rng.choice(TIMES),
            "valid_to": rng.choice([None, OPEN_END_DATE, OPEN_END_DATE, *TIMES]),
            "is_current": rng.choice([True, True, False, False, None]),
        }
        for key in [*_candidate_keys()[:-3], "retired"]
        for modified_at in rng.sample([None, *TIMES], rng.randint(1, 9))
    ]
