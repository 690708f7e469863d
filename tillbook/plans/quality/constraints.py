"""Check the constraints that the till app enforces but manual edits can bypass."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from tillbook.functions import cells
from tillbook.functions.money import zero_if_null
from tillbook.operators.cleaning import CREDIT_METHOD, source_name
from tillbook.operators.copies import find_duplicate_keys
from tillbook.operators.joins import lookup, union_all
from tillbook.sources.schemas import CATEGORIES, EXPENSES, LINES, PRODUCTS, SALES, Sheet
from tillbook.sources.shop import Shop


@dataclass(frozen=True)
class Rule:
    """A column constraint. The ``broken`` predicate takes a cell's trimmed text and parsed value.

    A rule without ``broken`` is a uniqueness constraint on the column.
    """

    column: str
    name: str
    broken: Callable[[Column, Column], Column] | None = None


def required(*columns: str) -> list[Rule]:
    """Build rules that reject blank cells."""
    return [Rule(column, "nulo", lambda text, _: text.isNull()) for column in columns]


def parseable(*columns: str) -> list[Rule]:
    """Build rules that require non-blank cells to parse as their column's type."""
    return [
        Rule(c, "tipo", lambda text, value: text.isNotNull() & value.isNull())
        for c in columns
    ]


def whole_number(column: str) -> Rule:
    return Rule(column, "entero", lambda _, value: value != floor(value))


def max_length(column: str, length: int) -> Rule:
    return Rule(column, "longitud", lambda text, _: F.length(text) > length)


def one_of(column: str, *values: str, in_any_case: Sequence[str] = ()) -> Rule:
    """Allow only exact ``values`` or case-insensitive matches of the lowercase ``in_any_case``."""

    def is_invalid(text: Column, _: Column) -> Column:
        return ~text.isin(*values) & ~lower(text).isin(*in_any_case)

    return Rule(column, "enum", is_invalid)


def unique(column: str) -> Rule:
    return Rule(column, "unico")


# The declared keys, lengths and allowed values of each sheet.
RULES = {
    SALES: [
        *required("id_venta", "fecha_hora", "metodo_pago"),
        *parseable("fecha_hora"),
        max_length("metodo_pago", 20),
        one_of("metodo_pago", "Efectivo", "Tarjeta", "QR", in_any_case=[CREDIT_METHOD]),
        unique("id_venta"),
    ],
    LINES: [
        *required(*LINES.cells),
        *parseable(
            "cantidad", "subtotal", "precio_compra_aplicado", "precio_venta_aplicado"
        ),
        whole_number("cantidad"),
        max_length("id_producto", 50),
        unique("id_detalle"),
    ],
    CATEGORIES: [
        *required(*CATEGORIES.cells),
        max_length("nombre_categoria", 50),
        unique("id_categoria"),
    ],
    PRODUCTS: [
        *required("id_producto", "nombre", "precio_compra", "precio_venta"),
        *parseable("precio_compra", "precio_venta", "stock_inicial", "stock_minimo"),
        max_length("id_producto", 50),
        max_length("nombre", 100),
        unique("id_producto"),
    ],
    EXPENSES: [
        *required(*EXPENSES.cells),
        *parseable("fecha", "monto"),
        max_length("tipo_gasto", 20),
        max_length("descripcion", 150),
        one_of("tipo_gasto", "Fijo", "Variable"),
        unique("id_gasto"),
    ],
}


def check_constraints(
    raw_df: DataFrame, sheet: Sheet, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per rule with its violation count and the sheet's total raw row count.

    All cell-level rules share one scan; each uniqueness rule shuffles only its own column.
    """
    rule_counts = [
        struct(
            lit(rule.column).alias("columna"),
            lit(rule.name).alias("regla"),
            count_if(_violates_rule(rule)).alias("violaciones"),
            count("*").alias("filas"),
        )
        for rule in rules
    ]
    parsed_df = _with_parsed_values(raw_df, sheet)
    cell_counts = parsed_df.agg(array(*rule_counts).alias("counts")).select(
        inline("counts")
    )
    duplicate_counts = [
        find_duplicate_keys(parsed_df, rule.column).select(
            lit(rule.column).alias("columna"),
            lit(rule.name).alias("regla"),
            col("copias").alias("violaciones"),
        )
        for rule in rules
        if not rule.broken
    ]
    return (
        union_all([cell_counts, *duplicate_counts])
        .groupBy(lit(sheet.name).alias("tabla"), "columna", "regla")
        .agg(
            F.sum("violaciones").alias("violaciones"),
            zero_if_null(F.max("filas")).alias("filas"),
        )
    )


def check_sales_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Count violations of each declared rule in current and archived sales and lines."""
    return _check_sheets(Shop(spark, location), SALES, LINES)


def check_master_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Count violations of each declared rule in categories, products and expenses."""
    return _check_sheets(Shop(spark, location), CATEGORIES, PRODUCTS, EXPENSES)


def list_violations(
    raw_df: DataFrame, sheet: Sheet, rules: Sequence[Rule]
) -> DataFrame:
    """Return one row per raw row and violated rule, with its location and the invalid value.

    Rows without an id can be located by ``recibido`` and ``fila``, their pipe-delimited cells.
    """
    received_at = col("recibido") if sheet.stamps else lit(None).cast("timestamp_ntz")
    serialized_row = array_join(array(*sheet.cells), "|", "")

    def build_violation(rule: Rule) -> Column:
        return struct(
            lit(rule.column).alias("columna"),
            lit(rule.name).alias("regla"),
            col(rule.column).alias("valor"),
        )

    def explode_violations(df: DataFrame, *violations: Column) -> DataFrame:
        return df.select(
            source_name(sheet).alias("tabla"),
            col(sheet.key).alias("id_fila"),
            inline(array(*violations)),
            received_at.alias("recibido"),
            when(isnull(sheet.key), serialized_row).alias("fila"),
        ).filter(isnotnull("regla"))

    parsed_df = _with_parsed_values(raw_df, sheet)
    cell_violations = explode_violations(
        parsed_df,
        *(when(_violates_rule(rule), build_violation(rule)) for rule in rules),
    )
    uniqueness_violations = [
        explode_violations(
            lookup(
                parsed_df,
                find_duplicate_keys(parsed_df, rule.column),
                rule.column,
                "left_semi",
            ),
            build_violation(rule),
        )
        for rule in rules
        if not rule.broken
    ]
    return union_all([cell_violations, *uniqueness_violations])


def cells_to_fix(spark: SparkSession, location: str) -> DataFrame:
    """List every cell that violates a declared rule, for manual correction in the sheets."""
    shop = Shop(spark, location)
    return union_all(
        list_violations(shop.raw_tiers(s), s, rules) for s, rules in RULES.items()
    )


def flag_invalid_rows(
    raw_df: DataFrame, sheet: Sheet, rules: Sequence[Rule]
) -> DataFrame:
    """Trim raw cells and add parsed ``<cell>_value`` columns and an ``invalida`` flag."""
    is_invalid = greatest(lit(False), *map(_violates_rule, _simplify_cell_rules(rules)))
    return _with_parsed_values(raw_df, sheet).withColumn("invalida", is_invalid)


def satisfies_rules(sheet: Sheet, rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true when a raw row passes all cell-level rules.

    Each rule re-parses its cell, so prefer :func:`flag_invalid_rows` for a whole sheet.
    """
    violations = [
        rule.broken(cells.text(rule.column), sheet.cells[rule.column](rule.column))
        for rule in _simplify_cell_rules(rules)
    ]
    return ~greatest(lit(False), *violations)


def _simplify_cell_rules(rules: Sequence[Rule]) -> list[Rule]:
    """Return equivalent cell-level rules, merging required and parseable into one null check."""
    mergeable_names = ("nulo", "tipo")
    required_cols, typed_cols = (
        {r.column for r in rules if r.name == name} for name in mergeable_names
    )
    merged_cols = sorted(required_cols & typed_cols)
    other_rules = [
        r
        for r in rules
        if r.broken and not (r.column in merged_cols and r.name in mergeable_names)
    ]
    return [
        *(
            Rule(column, "valor", lambda _, value: value.isNull())
            for column in merged_cols
        ),
        *other_rules,
    ]


def _check_sheets(shop: Shop, *sheets: Sheet) -> DataFrame:
    return union_all(check_constraints(shop.raw_tiers(s), s, RULES[s]) for s in sheets)


def _with_parsed_values(raw_df: DataFrame, sheet: Sheet) -> DataFrame:
    text_cols = [cells.text(name).alias(name) for name in sheet.cells]
    value_cols = [
        parse(name).alias(f"{name}_value") for name, parse in sheet.cells.items()
    ]
    return raw_df.select(
        *text_cols, *value_cols, *(n for n in raw_df.columns if n not in sheet.cells)
    )


def _violates_rule(rule: Rule) -> Column:
    if not rule.broken:
        return lit(False)
    return rule.broken(col(rule.column), col(f"{rule.column}_value"))
