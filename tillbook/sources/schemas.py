"""Schemas of a shop's sheets. Names and labels are in Spanish to match the POS and dashboard."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillbook.functions.cells import date, number, text, timestamp


class SheetError(ValueError):
    """A sheet is missing or lacks columns. ``missing`` lists the columns as ``sheet.column``."""

    def __init__(self, message: str, missing: Iterable[str] = ()):
        super().__init__(message)
        self.missing = sorted(missing)


@dataclass(frozen=True, eq=False)
class Sheet:
    """A raw table definition: string columns with their parsers, plus typed ingestion metadata."""

    name: str
    cells: Mapping[str, Callable[[str], Column]]
    stamps: Mapping[str, DataType] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The first column. A blank key means the row was cleared rather than deleted."""
        return next(iter(self.cells))

    @property
    def columns(self) -> list[str]:
        return [*self.cells, *self.stamps]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, self.stamps.get(name, StringType()))
                for name in self.columns
            ]
        )

    def require_columns(self, actual_columns: list[str], source: str) -> None:
        """Raise :class:`SheetError` if a required column is missing from ``actual_columns``."""
        missing = [
            name
            for name in self.columns
            if name not in (*actual_columns, *self.optional)
        ]
        if missing:
            raise SheetError(
                f"{source} lacks the column(s) {', '.join(missing)} of {self.name}",
                (f"{self.name}.{name}" for name in missing),
            )

    def require_cells(self, actual_columns: list[str], source: str) -> None:
        """Like :meth:`require_columns`, but skip the arrival timestamp, which ingestion can add."""
        self.require_columns([*actual_columns, *_ARRIVAL_COLUMNS], source)


_ARRIVAL_COLUMNS = {"recibido": TimestampNTZType()}

SALES = Sheet(
    "ventas",
    {
        "id_venta": text,
        "fecha_hora": timestamp,
        "metodo_pago": text,
        "cliente_nota": text,
    },
    _ARRIVAL_COLUMNS,
    optional=("cliente_nota",),
)
LINES = Sheet(
    "detalle_ventas",
    {
        "id_detalle": text,
        "id_venta": text,
        "id_producto": text,
        "cantidad": number,
        "subtotal": number,
        "precio_compra_aplicado": number,
        "precio_venta_aplicado": number,
    },
    _ARRIVAL_COLUMNS,
)
SALES_ARCHIVE = replace(SALES, name="ventas_historicas")
LINES_ARCHIVE = replace(LINES, name="detalle_ventas_historicas")
# Rows captured by the shop but not yet ingested, so they have no arrival timestamp.
NEW_SALES = replace(SALES, name="ventas_nuevas", stamps={})
NEW_LINES = replace(LINES, name="detalle_ventas_nuevas", stamps={})
PRODUCTS = Sheet(
    "productos",
    {
        "id_producto": text,
        "id_categoria": text,
        "nombre": text,
        "precio_compra": number,
        "precio_venta": number,
        "stock_inicial": number,
        "stock_minimo": number,
    },
)
PRODUCT_EDITS = Sheet(
    "cambios_productos",
    {**PRODUCTS.cells, "accion": text},
    {"id_cambio": LongType(), "editado": TimestampNTZType()},
)
CATEGORIES = Sheet("categorias", {"id_categoria": text, "nombre_categoria": text})
EXPENSES = Sheet(
    "gastos",
    {
        "id_gasto": text,
        "fecha": date,
        "tipo_gasto": text,
        "descripcion": text,
        "monto": number,
    },
    _ARRIVAL_COLUMNS,
)
SNAPSHOTS = Sheet(
    "snapshots_inventario", {"id_producto": text, "mes": text, "stock_cierre": number}
)
STOCK_COUNTS = Sheet("conteo_fisico", {"id_producto": text, "stock_fisico": number})

# Maps each sheet truncated by the month-end close to its archive, in processing order.
ARCHIVES = {SALES: SALES_ARCHIVE, LINES: LINES_ARCHIVE}
NEW_SHEETS = {SALES: NEW_SALES, LINES: NEW_LINES}

SHEETS = {
    sheet.name: sheet
    for sheet in (
        SALES,
        SALES_ARCHIVE,
        LINES,
        LINES_ARCHIVE,
        PRODUCTS,
        PRODUCT_EDITS,
        CATEGORIES,
        EXPENSES,
        SNAPSHOTS,
        STOCK_COUNTS,
        NEW_SALES,
        NEW_LINES,
    )
}
