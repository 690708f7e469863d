"""Migrate the raw sheets into typed tables with primary and foreign key constraints enforced."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)

from tillbook.functions import cells
from tillbook.functions.money import sum_amount
from tillbook.operators.cleaning import source_name
from tillbook.operators.copies import flag_duplicates, find_duplicate_keys
from tillbook.operators.joins import lookup, union_all, find_unmatched_rows
from tillbook.plans.quality.constraints import RULES, satisfies_rules, flag_invalid_rows
from tillbook.session import materialize, run_concurrently
from tillbook.sources.schemas import (
    CATEGORIES,
    EXPENSES,
    LINES,
    PRODUCTS,
    SALES,
    Sheet,
    SheetError,
)
from tillbook.sources.shop import Shop
from tillbook.sources.tables import Warehouse

MODEL_QUARANTINE = "modelo_cuarentena"

# Row outcomes, in order of precedence.
OUTCOMES = INVALID, REPEATED, ORPHANED, LOADED = (
    "invalida",
    "repetida",
    "huerfana",
    "cargada",
)

# Each foreign key has the same name as its parent's key. Parents load before their children.
_LOAD_ORDER = ((CATEGORIES, SALES, EXPENSES), (PRODUCTS,), (LINES,))
_PARENTS = {PRODUCTS: (CATEGORIES,), LINES: (SALES, PRODUCTS)}
_AMOUNT_COLUMNS = {PRODUCTS: "precio_venta", LINES: "subtotal", EXPENSES: "monto"}


def get_model_table_name(sheet: Sheet) -> str:
    """Return the name of a sheet's typed table."""
    return f"modelo_{sheet.name}"


def classify_rows(
    raw_df: DataFrame, sheet: Sheet, parents: dict[str, DataFrame]
) -> DataFrame:
    """Parse raw rows, adding ``resultado``, ``origen`` and, for rejected rows, raw ``celdas``.

    ``parents`` maps each foreign key to its parent table. Fractional quantities are valid.
    Deduplication keeps the last valid row received per key; ties go to the greatest cell values.
    """
    rules = [rule for rule in RULES[sheet] if rule.name != "entero"]
    # Keep rows raw through the joins and only trim their ids. A join key that depended on the
    # rules would reparse every cell in each scan and filter that Spark derives from it.
    order_by = [
        satisfies_rules(sheet, rules),
        *sheet.stamps,
        *map(cells.text, sheet.cells),
    ]
    keyed_df = raw_df.withColumn("_key", cells.text(sheet.key))
    df = union_all(flag_duplicates(keyed_df, "_key", order_by)).drop("_key")

    outcome = when(col("invalida"), INVALID).when(col("sobrante"), REPEATED)
    for key, parent in parents.items():
        parent_keys = parent.select(
            col(key).alias("_key"), lit(True).alias(f"_has_{key}")
        )
        df = lookup(df.withColumn("_key", cells.text(key)), parent_keys, "_key").drop(
            "_key"
        )
        outcome = outcome.when(isnotnull(key) & isnull(f"_has_{key}"), ORPHANED)

    raw_columns = {f"_raw_{name}": col(name) for name in sheet.cells}
    raw_cell_map = map_from_arrays(lit(list(sheet.cells)), array(*raw_columns))
    return flag_invalid_rows(df.withColumns(raw_columns), sheet, rules).select(
        *(col(f"{name}_value").alias(name) for name in sheet.cells),
        *sheet.stamps,
        outcome.otherwise(LOADED).alias("resultado"),
        source_name(sheet).alias("origen"),
        when(outcome.isNotNull(), raw_cell_map).alias("celdas"),
    )


def validate_key_constraints(tables: dict[Sheet, DataFrame]) -> None:
    """Raise ``SheetError`` on duplicate primary keys or orphaned foreign keys."""
    violations = []
    for sheet, df in tables.items():
        violations.append(
            _select_violations(
                find_duplicate_keys(df, sheet.key), f"{sheet.name} repeats a key"
            )
        )
        for parent in _PARENTS.get(sheet, ()):
            foreign_keys = df.select(parent.key).dropna().distinct()
            orphans = find_unmatched_rows(foreign_keys, tables[parent], parent.key)
            violations.append(
                _select_violations(
                    orphans, f"{sheet.name} refers to missing {parent.name}"
                )
            )
    if violation_rows := union_all(violations).distinct().collect():
        raise SheetError("; ".join(sorted(row.fault for row in violation_rows)))


def load_relational_model(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Publish the five declared tables with types, primary keys and foreign keys enforced.

    Rejected rows are quarantined with a reason, and rejection cascades to child rows. Nothing is
    published unless the staged tables pass validation. Returns row counts and amounts per outcome.
    """
    shop = Shop(spark, location)
    warehouse = Warehouse(spark, output)
    is_loaded = col("resultado") == LOADED
    classified = {}

    def classify_sheet(sheet: Sheet) -> DataFrame:
        parents = {
            p.key: classified[p].filter(is_loaded) for p in _PARENTS.get(sheet, ())
        }
        return materialize(classify_rows(shop.raw_tiers(sheet), sheet, parents))

    for level in _LOAD_ORDER:
        classified.update(
            zip(
                level,
                run_concurrently(
                    spark, *(partial(classify_sheet, sheet) for sheet in level)
                ),
            )
        )

    results = {
        get_model_table_name(s): df.filter(is_loaded)[s.columns]
        for s, df in classified.items()
    }
    results[MODEL_QUARANTINE] = union_all(
        df.filter(~is_loaded)
        .drop(*sheet.cells)
        .select(lit(sheet.name).alias("tabla"), "*")
        for sheet, df in classified.items()
    )
    staging_tasks = (
        partial(warehouse.published(name).stage, df) for name, df in results.items()
    )
    staged = run_concurrently(spark, *staging_tasks)
    validate_key_constraints(
        {sheet: table.rows for sheet, table in zip(classified, staged)}
    )
    *tables, quarantine = [table.publish() for table in staged]
    return union_all(
        _summarize_outcomes(sheet, df, quarantine)
        for sheet, df in zip(classified, tables)
    )


def _select_violations(df: DataFrame, message: str) -> DataFrame:
    return df.select(lit(message).alias("fault"))


def _summarize_outcomes(
    sheet: Sheet, loaded: DataFrame, quarantine: DataFrame
) -> DataFrame:
    amount_col = _AMOUNT_COLUMNS.get(sheet, "no_amount")
    rejected = (
        quarantine.filter(col("tabla") == sheet.name)
        .select(
            "resultado", try_element_at("celdas", lit(amount_col)).alias(amount_col)
        )
        .withColumn(amount_col, cells.number(amount_col))
    )

    def aggregate_outcome(outcome: str) -> Column:
        has_outcome = col("resultado") == outcome
        return struct(
            lit(sheet.name).alias("tabla"),
            lit(outcome).alias("resultado"),
            count_if(has_outcome).alias("filas"),
            sum_amount(amount_col, has_outcome).cast("double").alias("importe"),
        )

    df = union_all([loaded.withColumn("resultado", lit(LOADED)), rejected])
    return df.agg(array(*map(aggregate_outcome, OUTCOMES)).alias("figures")).select(
        inline("figures")
    )
