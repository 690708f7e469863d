"""Check physical plans for performance problems that run times on small data would not reveal."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from tests.compare import rows
from tillbook.jobs.archives import archive_by_month
from tillbook.jobs.incremental import incremental_finance_refresh
from tillbook.jobs.relational import classify_rows
from tillbook.operators.joins import lookup
from tillbook.operators.pairing import (
    join_sale_lines,
    sold_lines,
    aggregate_sale_totals,
)
from tillbook.plans.finance.model import build_shop_finance
from tillbook.plans.quality.constraints import cells_to_fix, check_sales_constraints
from tillbook.plans.quality.profile import column_profile
from tillbook.plans.sales.prices import margin_erosion
from tillbook.plans.stock.model import build_shop_inventory
from tillbook.session import materialize
from tillbook.sources import publishing, tables
from tillbook.sources.schemas import LINES, PRODUCTS, SALES
from tillbook.sources.shop import Shop

# Methods over this many bytes are interpreted instead of JIT-compiled, running about 10x slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames stored or published during a test, keyed by output path."""
    dfs_by_path = {}
    original_write = publishing.write_folder

    def record_write(df, path, *args):
        dfs_by_path[path] = df
        original_write(df, path, *args)

    for module in (publishing, tables):
        monkeypatch.setattr(module, "write_folder", record_write)
    return dfs_by_path


def get_max_partition_rows(df):
    return max(
        Counter(row[-1] for row in rows(df.select("*", spark_partition_id()))).values()
    )


def create_skewed_lines(spark, num_rows):
    """Create typed sale lines with a third of the rows assigned to sale 0."""
    one = lit(1).cast("decimal(14,4)")
    sale_id = when(col("id") < num_rows // 3, 0).otherwise(col("id")).cast("string")
    return (
        spark.range(num_rows)
        .repartition(16)
        .select(
            sale_id.alias("id_venta"),
            md5(col("id").cast("string")).alias("id_producto"),
            one.alias("cantidad"),
            one.alias("precio_compra_aplicado"),
            one.alias("precio_venta_aplicado"),
        )
    )


def test_models_scan_only_required_columns_and_tables(spark, small_shop, plan):
    shop = Shop(spark, small_shop)
    read_schemas = " ".join(
        re.findall(r"ReadSchema: .*", plan(build_shop_finance(shop)))
    )
    assert not re.findall(
        r"cliente_nota|id_producto|subtotal|descripcion|recibido", read_schemas
    )
    assert "historicas" not in plan(build_shop_inventory(shop))


@pytest.mark.parametrize(("copies", "lines"), [(1500, 1500), (1, 200_000)])
def test_hot_key_join_output_is_spread_across_partitions(
    spark, configure, copies, lines
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sales_df, lines_df = (
        spark.range(-hot_rows, other_rows).select(
            greatest("id", lit(-1)).alias("id_venta")
        )
        for hot_rows, other_rows in ((copies, 50), (lines, 20))
    )
    counts = dict(
        rows(join_sale_lines(sales_df, lines_df).groupBy(spark_partition_id()).count())
    )
    assert sum(counts.values()) == copies * lines + 50
    assert max(counts.values()) < copies * lines / 3


@pytest.mark.parametrize(
    "report", [check_sales_constraints, cells_to_fix, column_profile]
)
def test_wide_scan_codegen_stays_under_jit_limit(
    spark, small_shop, configure, plan, report
):
    configure({"spark.sql.adaptive.enabled": "false"})
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan(report(spark, small_shop), "codegen")
    )
    assert max(map(int, sizes)) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    "join",
    [
        sold_lines,
        lambda sales_df, lines_df: lookup(
            lines_df, sales_df.groupBy("id_venta").count(), "id_venta"
        ),
    ],
    ids=["sold_lines", "lookup"],
)
def test_hot_key_triggers_aqe_skew_join(spark, like_a_cluster, configure, plan, join):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    sales_df = spark.range(30_000).selectExpr("string(id) AS id_venta")
    joined_df = join(sales_df, create_skewed_lines(spark, 30_000))
    joined_df.collect()
    assert "skew=true" in plan(joined_df, "simple")


def test_many_to_many_key_is_aggregated_without_join_explosion(spark):
    sales_df = spark.range(300_000).select(lit("0").alias("id_venta"))
    lines_df = create_skewed_lines(spark, 900_000)
    for joined_df in (
        aggregate_sale_totals(sales_df, lines_df),
        sold_lines(sales_df, lines_df),
    ):
        assert rows(joined_df.agg(F.sum("ingresos"))) == [(300_000**2,)]


def test_placeholder_id_lines_do_not_fan_out_per_day(spark):
    sales_df = spark.range(20_000).select(
        lit("0").alias("id_venta"), col("id").alias("day")
    )
    lines_df = create_skewed_lines(spark, 900_000).withColumn("id_producto", lit("A"))
    joined_df = sold_lines(sales_df, lines_df, "day")
    assert rows(joined_df.agg(count("*"), F.sum("copias"))) == [
        (20_000, 20_000 * 300_000)
    ]


def test_lines_are_preaggregated_for_many_placeholder_ids(spark, like_a_cluster):
    sale_id = (monotonically_increasing_id() % 300).cast("string")
    sales_df = (
        spark.range(3000, numPartitions=1).toDF("day").withColumn("id_venta", sale_id)
    )
    lines_df = create_skewed_lines(spark, 6000).coalesce(1)
    lines_df = materialize(
        lines_df.withColumns({"id_venta": sale_id, "id_producto": lit("A")})
    )
    joined_df = sold_lines(materialize(sales_df), lines_df, "day")
    assert rows(joined_df.agg(count("*"), F.sum("copias"))) == [(3000, 3000 * 20)]


def test_placeholder_id_products_are_spread_across_partitions(spark, like_a_cluster):
    sales_df = spark.range(50).select(
        lit("0").alias("id_venta"), col("id").alias("day")
    )
    joined_df = sold_lines(sales_df, create_skewed_lines(spark, 60_000), "day")
    counts = dict(rows(joined_df.groupBy(spark_partition_id()).count()))
    assert sum(counts.values()) == 50 * 20_000
    assert max(counts.values()) < 50 * 20_000 / 3


def test_relational_load_parses_each_line_once(spark, corner_shop, configure, plan):
    configure({"spark.sql.adaptive.enabled": "false"})
    shop = Shop(spark, corner_shop)
    parents = {sheet.key: shop.raw(sheet) for sheet in (SALES, PRODUCTS)}
    lines_df = classify_rows(shop.raw_tiers(LINES), LINES, parents)
    parse_nodes = [
        node for node in plan(lines_df).splitlines() if "RLIKE(cantidad" in node
    ]
    # Exclude the max_by deduplication, which reads only stored rows with duplicate keys.
    assert (
        sum(
            node.count("RLIKE(cantidad") for node in parse_nodes if "max_by" not in node
        )
        == 1
    )
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(lines_df, "codegen"))
    assert max(map(int, sizes)) < MAX_JIT_METHOD_BYTES


def test_prices_are_parsed_once_and_aggregated_in_one_shuffle(spark, corner_shop, plan):
    physical_plan = plan(margin_erosion(spark, corner_shop))
    assert not re.findall(r"Condition : .*RLIKE\(precio", physical_plan)
    assert physical_plan.count("hashpartitioning(id_producto") == 2
