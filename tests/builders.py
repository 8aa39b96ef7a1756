"""Builders for small test tables. All hospitals and claims in the tests are synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from claimspark.schemas import AMOUNT_COLUMNS, CLAIMS, PROVIDERS, TABLE_SCHEMAS
from claimspark.session import create_small_df


def day_timestamp(days: float) -> datetime:
    """Return the timestamp ``days`` days after 2025-01-01."""
    return datetime(2025, 1, 1) + timedelta(days=days)


def claim(claim_id: str | None, **values: object) -> dict:
    defaults = (
        "P1",
        "470",
        "Joint",
        "Bones",
        10,
        300.0,
        200.0,
        100.0,
        1,
        "65-74",
        2023,
    )
    return dict(zip(CLAIMS.names, (claim_id, *defaults))) | values


def provider(provider_id: str | None, **values: object) -> dict:
    return (
        dict(zip(PROVIDERS.names, (provider_id, "Mercy", "OH", "Specialty", 100)))
        | values
    )


def make_message(
    message_id: int, claim_id: str | None, at: float = 0, **values: object
) -> dict:
    envelope = {
        "submitted_at": day_timestamp(at),
        "received_at": day_timestamp(at),
        "is_void": False,
    }
    return {"message_id": message_id} | envelope | claim(claim_id) | values


def make_provider_change(
    change_id: int, provider_id: str | None, at: float, **values: object
) -> dict:
    return {"change_id": change_id, "changed_at": day_timestamp(at)} | provider(
        provider_id, **values
    )


def drg(
    code: str, category: str = "Bones", base_charge: int = 300, base_pay: int = 200
) -> dict:
    values = (code, "Joint", category, base_charge, base_pay)
    return dict(zip(TABLE_SCHEMAS["drg_catalog"].names, values))


def lines(texts: Iterable[str]) -> list[dict]:
    return [
        {"line_id": n, "file_name": "a.csv", "line": text}
        for n, text in enumerate(texts, 1)
    ]


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    schema = TABLE_SCHEMAS[name]
    return create_small_df(
        spark, ([row[column] for column in schema.names] for row in rows), schema
    )


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables to ``data_dir`` as Parquet; all other tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_dirty_tables(seed: int, size: int = 1) -> dict[str, list[dict]]:
    """Generate dirty, low-cardinality tables with many ties, duplicates and nulls.

    The data is skewed: one provider has a third of all rows. Generates ``600 * size`` claims.
    """
    rng = random.Random(seed)

    def choice_or_null(*options: object) -> object:
        return None if rng.random() < 0.12 else rng.choice(options)

    known_ids = ["", *(f"P{i}" for i in range(1, 25))]

    def random_provider_id() -> str | None:
        return (
            "P1"
            if rng.random() < 0.35
            else choice_or_null(*known_ids[:-2], "p1", "P1\xa0", "P99", "P100")
        )

    def random_provider_values() -> dict:
        return {
            "provider_name": choice_or_null(
                "Mercy", "", ' St. "Ann", East\\\r\n', "Zoë 🏥"
            ),
            "state": choice_or_null("OH", "MA", "oh", "", "Ü", "🏥", "￮"),
            "provider_type": choice_or_null(
                "Teaching Hospital", "Specialty", "teaching hospital", ""
            ),
            "bed_count": choice_or_null(-1, 0, 1, 99, 100, 299, 300, 499, 500),
        }

    def random_claim_values() -> dict:
        return {
            "provider_id": random_provider_id(),
            "drg_code": choice_or_null("070", "070", "470", "871", "70", ""),
            "drg_description": choice_or_null("Joint", "Joint", "", 'a,"b"\n'),
            "diagnosis_category": choice_or_null("Bones", "Infectious", "bones ", ""),
            "total_discharges": choice_or_null(-8, 0, 1, 8, 32, 32, 160),
            **{
                column: choice_or_null(
                    -100.01, 0.0, 0.01, 100.02, 100.03, 150.0, 500.0, 68500.0
                )
                for column in AMOUNT_COLUMNS
            },
            "readmitted_30day": choice_or_null(-1, 0, 1, 1, 5, 9),
            "patient_age_group": choice_or_null("65-74", "85+", ""),
            "discharge_year": choice_or_null(0, 2020, 2021, 2022, 2023, 2024, 2024),
        }

    def to_csv_line(row: dict) -> str:
        def format_field(value: object) -> str:
            text = (
                "" if value is None else str(value).replace("\n", "").replace("\r", "")
            )
            if rng.random() < 0.03:
                return rng.choice(
                    ['"', 'a"b', "1,2", "NaN", "1e999", "1e2", " 1", "9" * 19, "+1"]
                )
            should_quote = '"' in text or "," in text or rng.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        return ",".join(map(format_field, row.values()))

    claim_payloads = [random_claim_values() for _ in range(450 * size)]
    claims = [claim(f"C{i}", **rng.choice(claim_payloads)) for i in range(600 * size)]
    providers = [
        provider(provider_id, **random_provider_values()) for provider_id in known_ids
    ]
    day_offsets = (
        0,
        0.5,
        1,
        31,
        31.999,
        59,
        67.1,
        *(n / 64 for n in range(1, size**2)),
    )
    messages = []
    for message_id in range(1, 300 * size):
        submitted_day = rng.choice(day_offsets)
        existing_claim = claims[rng.randrange(80 * size)]
        values = existing_claim if rng.random() < 0.3 else random_claim_values()
        envelope = {
            "claim_id": choice_or_null(
                existing_claim["claim_id"],
                existing_claim["claim_id"],
                f"N{message_id % 40}",
            ),
            "received_at": day_timestamp(submitted_day + rng.choice((0, 1, 1.01, 32))),
            "is_void": rng.random() < 0.2,
        }
        messages.append(
            make_message(message_id, None, submitted_day) | values | envelope
        )
    versions = [random_provider_values() for _ in range(3)] + [
        dict.fromkeys(PROVIDERS.names[1:])
    ]
    changes = [
        make_provider_change(
            change_id,
            random_provider_id(),
            rng.choice(day_offsets),
            **rng.choice(versions),
        )
        for change_id in range(1, 90 * size)
    ]
    factor_columns = ("charge_factor", "pay_factor", "medicare_share", "readmit_factor")
    return {
        "claims": claims,
        "providers": providers,
        "drg_catalog": [
            drg("070", "Cardiovascular", 10001, 7777),
            drg("470"),
            drg("871", "Infectious", 0, 0),
            drg("999", "Never Billed"),
        ],
        "claim_drafts": [
            row
            | {
                column: choice_or_null(-1.005, 0.0, 0.75, 1.005, 1.15)
                for column in factor_columns
            }
            for row in claims[:300]
        ],
        "claim_feed": messages + rng.choices(messages, k=60 * size),
        "provider_feed": changes + rng.choices(changes, k=20 * size),
        "claim_csv": lines(
            [",".join(CLAIMS.names), "", *map(to_csv_line, claims[:300])]
        ),
        "provider_csv": lines(
            [",".join(PROVIDERS.names), "END", *map(to_csv_line, providers * 3)]
        ),
    }
