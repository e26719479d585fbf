"""Small test datasets. All names and values, including the corrupt ones, are synthetic."""

from __future__ import annotations

import csv
import io
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quaystar.model.feeds import ENRICHMENT_FEED, FILE_ARCHIVE, FILE_KINDS, VOYAGE_FEED
from quaystar.model.operational import OPERATIONAL_TABLES
from quaystar.model.spec import Feed, Table
from quaystar.model.star import D_DATE, FACT, LEGACY_FACTS

INPUT_TABLES = (
    *OPERATIONAL_TABLES,
    VOYAGE_FEED,
    ENRICHMENT_FEED,
    FILE_ARCHIVE,
    FACT,
    D_DATE,
    LEGACY_FACTS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, table: Table, rows: list[tuple]) -> None:
    columns = {}
    for index, column in enumerate(table.schema.split(", ")):
        name, dtype = column.split(" ")
        values = [row[index] for row in rows]
        if dtype in _ARROW_TYPES:
            columns[name] = pa.array(values, _ARROW_TYPES[dtype])
        else:
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[name] = pa.array(
                decimals, pa.decimal128(*map(int, re.findall(r"\d+", dtype)))
            )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path, row_group_size=20_000)


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> Path:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table in INPUT_TABLES:
        write_table(
            data_dir / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return data_dir


def read_table(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def read_columns(data_dir: Path, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row[column] for column in columns or row)
        for row in read_table(data_dir, name)
    ]


def voyage_record(
    record_no: int, received_on: date = date(2024, 6, 3), **overrides: str | None
) -> tuple:
    """Build a voyage feed record from valid defaults and the given field overrides."""
    defaults = f"{record_no};1/5/2024;3/5/2024;100;2;10;800;Delta;Carga;Alex;40;A;F;Vigo;Espanha".split(
        ";"
    )
    return (
        record_no,
        received_on,
        *(dict(zip(VOYAGE_FEED.columns, defaults, strict=True)) | overrides).values(),
    )


def fact_row(voyage: int, **values) -> tuple:
    """Build a fact row, overriding the defaults with ``values``."""
    defaults = (
        voyage,
        1,
        1,
        1,
        1,
        1,
        Decimal(100),
        2,
        Decimal(10),
        800,
        Decimal(48),
        3,
        Decimal(500),
    )
    return tuple((dict(zip(FACT.columns, defaults, strict=True)) | values).values())


def calendar_row(key: int, day: date) -> tuple:
    return (
        key,
        day,
        day.day,
        day.month,
        day.year,
        (day.month + 2) // 3,
        (day.month + 5) // 6,
    )


# A dataset small enough to verify by hand. Voyage 3 is still open, 4 has another destination and 5 has no company.
HARBOUR_TABLES = {
    "localizacao": [
        (1, "Vigo", "Espanha"),
        (2, "FigFoz", "Portugal"),
        (3, "Porto", "Portugal"),
    ],
    "empresabarco": [(1, "Atlântico")],
    "barco": [
        (10, "Aurora", "Carga", 120.5, "Portugal", 500, 1),
        (11, "Boreal", "Tanque", 90, "Noruega", None, 1),
        (12, "Cisne", "Carga", 80, "Malta", 300, 99),
    ],
    "condutor": [(5, "Alex", 40, "A")],
    "viagem": [
        (1, datetime(2023, 6, 30), datetime(2023, 7, 2), "concluida", 1, 2, 10, 5),
        (2, datetime(2024, 2, 28), datetime(2024, 3, 1), "concluida", 3, 2, 11, 5),
        (3, datetime(2024, 5, 1), datetime(2024, 5, 2), "aberta", 1, 2, 10, 5),
        (4, datetime(2024, 5, 1), datetime(2024, 5, 2), "concluida", 1, 3, 10, 5),
        (5, datetime(2024, 5, 1), datetime(2024, 5, 2), "concluida", 1, 2, 12, 5),
    ],
    "contentores": [(1, 1, 100), (2, 1, 200)],
    "taxas": [(1, 10), (1, 20), (1, 30)],
}

HARBOUR_VOYAGES = f"""{";".join(VOYAGE_FEED.columns)}
1;bad;bad;bad;0;0;1;Eco;Carga;Sam;30;B;F;Faro;Portugal
101;1/3/2024;04/03/2024;100,50;3;1500,25;800;Delta;Carga;Alex;41;A; m ;Brest;França
100;04/03/2024;02/03/2024;1,25;0;0;800;Delta;Carga;Alex;40;A;F;Vigo;Espanha
101;05/05/2024;06/05/2024;9;9;9;900;Foca;Carga;Sam;30;B;F;Faro;Portugal
102;31/12/2024;01/01/2025;10;1;10;500;Aurora;Carga;Alex;41;A;F;Porto;Portugal
103;30/02/2024;01/03/2024;10;1;10;500;Gaivota;Carga;Kim;50;C;F;Sines;Portugal
"""

HARBOUR_SEA_REPORTS = """id_viagem,estado_mar,distancia_km
1,Muito Calmo,"120,5"
2,pouco calmo,50
100,Tempestade,4000
101,Agitado,300
101,nevoeiro,310.26
999,Moderado,10
102,Calmo,far
"""


def write_harbour(data_dir: Path, **overrides: list[tuple]) -> Path:
    write_tables(data_dir, **(HARBOUR_TABLES | overrides))
    (data_dir / "voyages.csv").write_text(HARBOUR_VOYAGES, encoding="utf-8-sig")
    (data_dir / "sea.csv").write_text(HARBOUR_SEA_REPORTS, encoding="utf-8")
    return data_dir


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random tables with only the guaranteed constraints: unique, non-null first columns and non-null fact keys.

    Other columns may contain nulls, orphaned keys, ties, duplicates, overflows, and case or whitespace variants.
    """
    rng = random.Random(seed)

    def perturb(value, *edge_cases, rate=0.15):
        return rng.choice(edge_cases) if rng.random() < rate else value

    def gen_text(*names: str, long_rate=0.03):
        name = rng.choice(names)
        variant = perturb(
            name,
            None,
            "",
            name.upper(),
            f"{name}  ",
            f" {name}",
            f"{name}\xa0",
            name[1:],
            rate=0.3,
        )
        return perturb(variant, "🚢" * 512, "x" * 513, rate=long_rate)

    def gen_fk(ids: list[int], nullable=True):
        return perturb(
            perturb(rng.choice(ids), ids[0], rate=0.33),
            777,
            None if nullable else 778,
            rate=0.06,
        )

    def gen_amount(upper_bound: int, scale: int, *edge_cases):
        return perturb(
            Decimal(rng.randrange(upper_bound * 10**scale)).scaleb(-scale),
            None,
            0,
            -5,
            7,
            *edge_cases,
        )

    def gen_timestamp():
        # In the test time zone, daylight saving time skips an hour at the end of the second of these dates.
        start = rng.choice(
            [datetime(2016, 12, 28), datetime(2018, 11, 3), datetime(2020, 2, 26)]
        )
        return start + timedelta(
            minutes=30 * rng.randrange(200), microseconds=perturb(0, 1, 999_999)
        )

    vessel_names = ("Aurora", "Aurore", "Érica", "舟", "Boreal")
    skipper_names = ("Alex", "Álex", "Sam O'Neil", "Kim")
    cities = ("Vigo", "Faro", "São Tomé", "Brest")
    countries = ("Espanha", "França")
    types = ("Carga", "Tanque")
    ports = [-4, 0, *range(1, 12)]
    companies = [1, 2, 3, 4]
    vessels = [-3, *range(20), 2**40]
    skippers = list(range(-2, 25))
    voyages = [-(2**63), 2**63 - 1, *range(-5, 220)]
    days = [
        date(2015, 11, 20) + timedelta(days=rng.randrange(400) + rng.choice([0, 1200]))
        for _ in range(60)
    ]
    date_ids = rng.sample(range(-5, 90), len(days))

    def gen_voyage(key: int) -> tuple:
        departure = gen_timestamp()
        arrival = departure + timedelta(
            minutes=perturb(30 * rng.randrange(1, 150), 0, 59, -119)
        )
        status = perturb(
            "concluida", None, "Concluida", "concluida ", "concluída", "aberta"
        )
        port_keys = gen_fk(ports[::-1]), perturb(
            rng.choice([-4, 0]), gen_fk(ports), rate=0.5
        )
        timestamps = perturb(departure, None, rate=0.04), perturb(
            arrival, None, rate=0.04
        )
        return key, *timestamps, status, *port_keys, gen_fk(vessels), gen_fk(skippers)

    def gen_fact(key: int) -> tuple:
        dim_keys = [
            gen_fk(ids, nullable=False)
            for ids in (vessels[:16], skippers[:20], ports[:9], date_ids, date_ids)
        ]
        cargo = (
            perturb(rng.randrange(9), None, -1, 2**31 - 1),
            gen_amount(900, 3),
            perturb(800, None, 0, 300),
        )
        sea_report = perturb(rng.randint(1, 5), None, 0, 9, rate=0.3), gen_amount(
            30, 1, None, None
        )
        return (
            key,
            *dim_keys,
            gen_amount(90, 2, "9999999999.99"),
            *cargo,
            gen_amount(6, 0),
            *sea_report,
        )

    def gen_int_str(number: int):
        valid = perturb(str(number), f" {number} ", f"{number:+05d}")
        return perturb(
            valid,
            None,
            "",
            " ",
            "7.0",
            "\t7",
            "7\n",
            "٧",
            "9" * 20,
            "3000000000",
            rate=0.03,
        )

    def gen_decimal_str():
        base = f"{rng.randrange(900)},{rng.randrange(10**4)}"
        valid = perturb(base, "1,25", ",75", "120,", " -1e3 ", "2.5E-2", "0,0005")
        return perturb(
            valid,
            None,
            "",
            "NaN",
            "1.234,5",
            ",",
            "1e14",
            "999999999,9995",
            "11627906976,73",
            rate=0.04,
        )

    def gen_date_str():
        day = rng.choice(days) + timedelta(days=perturb(0, 1, 500, rate=0.4))
        valid = perturb(
            day.strftime("%d/%m/%Y"), f"{day.day}/{day.month}/{day.year}", "1/1/1500"
        )
        return perturb(
            valid,
            None,
            "",
            "29/02/2023",
            "1/2/24",
            " 1/2/2024",
            "2024-02-01",
            "1/1/0000",
            rate=0.03,
        )

    def gen_voyage_id():
        return gen_int_str(perturb(rng.randrange(100, 520), 450, rate=0.2))

    def gen_voyage_fields() -> tuple:
        cargo = (
            gen_decimal_str(),
            gen_int_str(rng.randrange(4)),
            gen_decimal_str(),
            gen_int_str(rng.choice([300, 800])),
        )
        vessel = gen_text(*vessel_names, long_rate=0.01), gen_text(*types, long_rate=0)
        sex = perturb("m", None, "\tf\xa0", " não diz ", "y" * 255, rate=0.4)
        skipper = (
            gen_text(*skipper_names, long_rate=0),
            gen_int_str(rng.choice([40, 41])),
            gen_text("A", "B", long_rate=0),
        )
        origin = gen_text(*cities, long_rate=0), gen_text(*countries, long_rate=0)
        return (
            gen_voyage_id(),
            gen_date_str(),
            gen_date_str(),
            *cargo,
            *vessel,
            *skipper,
            perturb(sex, "y" * 256, rate=0.01),
            *origin,
        )

    def gen_report_fields() -> tuple:
        labels = (
            "Muito Calmo",
            "muito  calmo",
            "moderado a calmo",
            "MODERADO",
            'agitado, "muito"',
            "Tempestade\r\n!",
        )
        return (
            gen_voyage_id(),
            perturb(rng.choice(labels), None, "", "nevoeiro"),
            perturb(gen_decimal_str(), "50", rate=0.5),
        )

    def gen_records(gen_fields, count: int) -> list[tuple]:
        numbers = sorted(rng.sample(range(-(2**61), 2**61), count))
        rows = [
            (n, date(2016, 1, 4) + timedelta(weeks=i * 24 // count), *gen_fields())
            for i, n in enumerate(numbers)
        ]
        return rng.sample(rows, count)

    def gen_file(file_no: int, feed: Feed, gen_fields) -> tuple:
        columns = rng.sample([*feed.columns, "obs"], len(feed.columns) + perturb(1, 0))
        content = io.StringIO(newline="")
        content.write(rng.choice(["", "\ufeff", "\n"]))
        csv_options = {
            "lineterminator": rng.choice(["\n", "\r\n"]),
            "quoting": perturb(csv.QUOTE_MINIMAL, csv.QUOTE_ALL),
        }
        writer = csv.writer(content, delimiter=feed.separator, **csv_options)
        writer.writerow(columns)
        for _ in range(rng.choice([0, 5, 30])):
            values = dict(
                zip(feed.columns, gen_fields(), strict=True), obs='see\n\n"note";,'
            )
            row = [values[column] for column in columns]
            writer.writerow(
                perturb(row, [], [""], [" "], row[:2], [*row, "more"], columns)
            )
        return (
            file_no,
            FILE_KINDS[feed],
            perturb(content.getvalue(), content.getvalue().rstrip("\r\n"), rate=0.4),
        )

    def gen_vessel(key: int) -> tuple:
        capacity = perturb(rng.choice([300, 800]), None, 0)
        return (
            key,
            gen_text(*vessel_names),
            gen_text(*types),
            gen_amount(400, 2),
            gen_text(*countries),
            capacity,
            gen_fk(companies),
        )

    return {
        "localizacao": [
            (-4, "FigFoz", None),
            (0, "FIGFOZ", "Portugal"),
            (1, "figfoz ", "Portugal"),
        ]
        + [(key, gen_text(*cities), gen_text(*countries)) for key in ports[3:]],
        "empresabarco": [
            (1, "Mar"),
            (2, "MAR "),
            (3, None),
            (4, perturb("Mar", "z" * 513, rate=0.5)),
        ],
        "barco": [
            (vessels[0], "Aurora", "Carga", 90, "Malta", 800, 1),
            *map(gen_vessel, vessels[1:]),
        ],
        "condutor": [
            (
                key,
                gen_text(*skipper_names),
                perturb(40, None, 0, -3, 41),
                gen_text("A", "B"),
            )
            for key in skippers
        ],
        "viagem": [gen_voyage(key) for key in voyages],
        "contentores": [
            (rng.randrange(99), gen_fk(voyages), gen_amount(900, 3, "999999999.999"))
            for _ in range(700)
        ],
        "taxas": [
            (gen_fk(voyages), gen_amount(90, 2, "9999999999.99", "-9999999999.99"))
            for _ in range(500)
        ],
        "d_tempo": [
            calendar_row(key, day) for key, day in zip(date_ids, days, strict=True)
        ],
        "f_viagem": [gen_fact(key) for key in range(170, 420)],
        "voyage_feed": gen_records(gen_voyage_fields, 400),
        "enrichment_feed": gen_records(gen_report_fields, 500),
        "feed_files": [
            *(
                gen_file(file_no, VOYAGE_FEED, gen_voyage_fields)
                for file_no in (-20, -3, 0, 2, 10, 11, 100, 2**62)
            ),
            *(
                gen_file(file_no, ENRICHMENT_FEED, gen_report_fields)
                for file_no in (-7, 1, 9, 12, 30, 200)
            ),
            (5, "voyage", ""),
        ],
        "legacy_facts": [
            (
                key,
                gen_amount(90, 2),
                perturb(rng.randrange(4), None),
                gen_amount(900, 3),
            )
            for key in range(240)
        ],
    }


def read_archived_records(data_dir: Path, feed: Feed) -> list[tuple]:
    """Parse a feed's archived files with Python's CSV reader into (file number, position, *fields) tuples."""
    records = []
    for file in read_table(data_dir, FILE_ARCHIVE.name):
        if file["feed"] == FILE_KINDS[feed]:
            text = io.StringIO(file["content"].removeprefix("\ufeff"), newline="")
            rows = [row for row in csv.reader(text, delimiter=feed.separator) if row]
            for position, row in enumerate(rows[1:], start=1):
                fields = dict(zip(rows[0], row, strict=False))
                records.append(
                    (
                        file["file_no"],
                        position,
                        *[fields.get(name, "") for name in feed.columns],
                    )
                )
    return sorted(records)
