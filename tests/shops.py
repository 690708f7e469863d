"""Shop datasets for tests. All rows, names and malformed values are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.sources.schemas import SHEETS

JUNE = datetime(2024, 6, 20, 12)
JULY = datetime(2024, 7, 20, 12)
AFTER_CLOSE = datetime(2024, 8, 1, 9, 0, 0, 1)


def table(sheet: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(SHEETS[sheet].schema)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(output_dir: Path, sheets: dict[str, list[tuple] | pa.Table]) -> str:
    """Write each sheet to a Parquet file and return the dataset path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in sheets.items():
        arrow_table = rows if isinstance(rows, pa.Table) else table(name, rows)
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_empty_shop(**sheets: list[tuple]) -> dict[str, list[tuple]]:
    """Build a shop dataset in which every sheet is empty except those provided."""
    return {name: sheets.get(name, []) for name in SHEETS}


def make_small_shop() -> dict[str, list[tuple]]:
    """Build a shop dataset small enough to verify by hand, with one of each data quality issue."""
    return make_empty_shop(
        categorias=[("1", "Abarrotes"), ("2", "Limpieza")],
        productos=[
            ("P1", "1", " Arroz ", "8.00", "11.00", "100", "10"),
            ("P2", "1", "Aceite", "12.00", "15.00", "10", "5"),
            ("P3", "2", "Jabon", "3.00", "5.00", "2", "1"),
            ("P4", "2", "Vela", "1.00", "2.00", "abc", None),
            (None,) * 7,
        ],
        snapshots_inventario=[("P1", "2024-05", "60"), ("P1", "2024-06", "50")],
        ventas=[
            ("V1", "03/07/2024 10:00:00", "Efectivo", None, JULY),
            ("V2", "15/07/2024 18:30:00", " FIADO ", "Ana", JULY),
            ("V3", "20/07/2024 09:15:00", "Fiado", "Luis", JULY),
            ("V4", "basura", None, None, JULY),
            (None, None, None, None, JULY),
        ],
        detalle_ventas=[
            ("L1", "V1", "P1", "2", "999", "8.00", "10.50", JULY),
            ("L2", "V1", " P2 ", "5", "75.00", "12.00", "15.00", JULY),
            ("L3", "V2", "P3", "3", "15.00", "3.00", "5.00", JULY),
            ("L4", "V2", "P1", "1", "10.50", "8.00", "10.50", JULY),
            ("L5", "V4", "P9", "1", "4.00", None, "4.00", JULY),
            ("L6", "V9", "P1", "4", "42.00", "8.00", "10.50", JULY),
            ("L7", "V1", "P3", "x", None, "3.00", "5.00", JULY),
        ],
        ventas_historicas=[
            ("H1", "10/06/2024 12:00:00", "QR", None, JUNE),
            ("H2", "11/06/2024 08:00:00", "fiado", None, JUNE),
        ],
        detalle_ventas_historicas=[
            ("L8", "H1", "P1", "9", "90.00", "7.00", "10.00", JUNE),
            ("L9", "H2", "P1", "1", "10.00", "7.00", "10.00", JUNE),
        ],
        gastos=[
            ("G1", "05/07/2024", "Fijo", "Luz", "30.00", JULY),
            ("G2", "01/05/2024", "Fijo", "Alquiler", "100.00", JUNE),
            ("G3", "31/02/2024", "Variable", "Bolsas", "7.00", JUNE),
            ("G4", "06/07/2024", "Variable", "Hielo", "n/a", JULY),
        ],
    )


def messy_shop(seed: int) -> dict[str, list[tuple]]:
    """Generate a random shop dataset with frequent duplicate keys and boundary values."""
    rng = random.Random(seed)
    pick = rng.choice
    codes = [
        "007",
        "7",
        "0",
        "00",
        "GR-1",
        "GR-2",
        "GR-12",
        "0123456",
        *map(str, range(500, 512)),
    ]
    names = [
        "Té verde",
        "TE  VERDE",
        "Te\u0301 verde",
        "Sal",
        'Pan, "rico"\n\\',
        "Ají 🌶",
        "Ajo",
    ]
    customers = ["Ana", "ana", "Sin Nombre", "José Pérez", "Jose Perez", "Josa Perez"]
    customers += ["\uffff", "🙂"]
    payment_methods = [
        "Efectivo",
        "EFECTIVO",
        "Tarjeta",
        "qr",
        "QR",
        "Fiado",
        "FIADO",
        "fiado parcial" * 2,
    ]
    prices = [
        "10",
        "10.00",
        "10.10",
        "1.005",
        "0",
        "2.3333",
        "12.",
        ".5",
        "1,234.50",
        "1e1",
        "-3",
    ]
    quantities = [
        "1",
        "1",
        "1",
        "1",
        "2",
        "2",
        "3",
        "0",
        "-1",
        "0.3333",
        "0.00005",
        "12",
        "900",
    ]
    descriptions = [
        "Luz marzo",
        "LUZ\xa0 Abril",
        "luz",
        "Mayo",
        "Agua",
        "Água",
        "agua  junio",
    ]
    boundary_times = [
        datetime(2024, 7, 1, 9),
        datetime(2024, 8, 1, 9),
        datetime(2024, 6, 1, 9),
        datetime(2024, 7, 31, 22, 5),
        datetime(2024, 7, 31, 23, 5),
        datetime(2024, 7, 5),
        datetime(2024, 5, 4),
        datetime(2023, 9, 3, 0, 30),
    ]

    def make_timestamp() -> datetime:
        if rng.random() < 0.4:
            return pick(boundary_times) + timedelta(microseconds=pick([-1, 0, 0, 1]))
        return datetime(2024, 8, 3) - timedelta(
            minutes=rng.randrange(pick([40, 640]) * 24 * 60)
        )

    def add_noise(value: object) -> str | None:
        sample = rng.random()
        if sample < 0.06:
            return pick([None, "", " ", "\t", "\xa0"])
        return (
            pick(" \u3000") + str(value) + pick("\n\x85")
            if sample < 0.15
            else str(value)
        )

    def make_number(values: list[str]) -> str | None:
        return add_noise(
            pick(["12,5", "NaN", "1d", "1e10"] if rng.random() < 0.05 else values)
        )

    def make_sale_id() -> str | None:
        base_id = rng.randrange(1, 260)
        return add_noise(
            pick([base_id] * 12 + [f"00{base_id}", 7, "V1", 10**17 + base_id % 3])
        )

    def make_sale() -> tuple:
        formats = ["%d/%m/%Y %H:%M:%S"] * 6 + ["%Y-%m-%d %H:%M", "%d/%m/%Y", "%d/%m/%y"]
        sale_time = add_noise(make_timestamp().strftime(pick(formats)))
        return (
            make_sale_id(),
            sale_time,
            add_noise(pick(payment_methods)),
            add_noise(pick(customers)),
            make_timestamp(),
        )

    def make_sale_line() -> tuple:
        code = pick(
            [*codes[:-4], "7", "7", "7", "123456", "GR-3", "GR-", "5000", "zzz"]
        )
        amounts = (
            make_number(quantities),
            make_number(prices),
            make_number(prices),
            make_number(prices),
        )
        return (
            add_noise(rng.randrange(900)),
            make_sale_id(),
            add_noise(code),
            *amounts,
            make_timestamp(),
        )

    def make_product() -> tuple:
        name = pick(names) + pick(["", f" {rng.randrange(99)}" * pick([1, 40])])
        stock = make_number(["0", "5", "50", "5000", "-2"]), make_number(
            ["0", "5", "50"]
        )
        identifiers = (
            add_noise(pick(codes)),
            add_noise(pick([1, 2, 10, 99])),
            add_noise(name),
        )
        return *identifiers, make_number(prices), make_number(prices), *stock

    def make_product_change(sequence_number: int) -> tuple:
        return (
            *make_product(),
            pick(["alta", "edicion", "edicion", "baja", "Baja"]),
            sequence_number,
            make_timestamp(),
        )

    def make_expense() -> tuple:
        day = add_noise(
            make_timestamp().strftime(pick(["%d/%m/%Y"] * 9 + ["%Y-%m-%d"]))
        )
        expense_type = add_noise(pick(["Fijo", "FIJO", "Variable", "otro"]))
        amount = make_number(["10", "10.0", "0.005", "-5", "7000"])
        return (
            add_noise(rng.randrange(150)),
            day,
            expense_type,
            add_noise(pick(descriptions)),
            amount,
            make_timestamp(),
        )

    def make_snapshot() -> tuple:
        month = pick(
            ["2023-12", "2024-01", "2024-04", "2024-05", "2024-06", "2024-00", "2023-1"]
        )
        return (
            add_noise(pick(codes[2:])),
            add_noise(month),
            make_number(["0", "40", "7000.5", "-1"]),
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    sales = with_duplicates([make_sale() for _ in range(320)])
    lines = with_duplicates([make_sale_line() for _ in range(700)])
    return {
        "ventas": sales[:160],
        "ventas_historicas": sales[160:],
        "detalle_ventas": lines[:350],
        "detalle_ventas_historicas": lines[350:],
        "productos": with_duplicates([make_product() for _ in range(40)]),
        "cambios_productos": with_duplicates(
            [make_product_change(n) for n in range(36)]
        ),
        "categorias": [
            ("1", "B"),
            (" 1", "A"),
            ("2", None),
            ("10", "x" * 51),
            (None, "Sin id"),
        ],
        "gastos": with_duplicates([make_expense() for _ in range(160)]),
        "snapshots_inventario": with_duplicates([make_snapshot() for _ in range(90)]),
        "conteo_fisico": [
            (add_noise(pick([*codes, "zzz"])), make_number(quantities))
            for _ in range(24)
        ],
        "ventas_nuevas": with_duplicates([make_sale()[:-1] for _ in range(60)]),
        "detalle_ventas_nuevas": with_duplicates(
            [make_sale_line()[:-1] for _ in range(120)]
        ),
    }
