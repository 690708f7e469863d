"""Suggest values for missing or incorrect product categories and expense types."""

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    get,
    isnotnull,
    lead,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from tillbook.clock import DEFAULT_RUN_TIME, get_close_time
from tillbook.functions.money import zero_if_null
from tillbook.functions.periods import timestamp_ntz_literal
from tillbook.learning.logistic import predict_probability
from tillbook.operators.joins import lookup
from tillbook.session import materialize
from tillbook.sources.schemas import CATEGORIES
from tillbook.sources.shop import Shop

# A word's vote weight is its top category's share raised to this power, so that one word specific
# to a category outweighs many words common to all.
VOTE_SHARPNESS = 4
# Added to the confidence denominator to keep confidence low when all votes are weak.
CONFIDENCE_SMOOTHING = 0.05
WORD_BUCKETS = 2**15


def words(text_col: str) -> Column:
    """Return distinct lowercase tokens. The first usually names the item, so it counts twice."""
    tokens = regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(array_append(tokens, concat_ws("", lit("^"), get(tokens, 0))))


def suggest_labels_by_word_vote(
    items: DataFrame, key_col: str, text_col: str, label_col: str
) -> DataFrame:
    """Predict a ``suggested`` label and ``confidence`` for each item using only the other items.

    Each word votes for its most frequent label. The model consists only of counts, so subtracting
    the item's own label gives an exact leave-one-out prediction. An empty token shared by all
    items provides a fallback to the majority label.
    """
    item_words = items.select(
        key_col, label_col, explode(array_append(words(text_col), "")).alias("word")
    )
    # One row per word and label. Leaving one item out can only promote the runner-up label.
    word_window = Window.partitionBy("word")
    rank_window = word_window.orderBy(desc("count"), label_col)
    label_count = struct("count", col(label_col).alias("label"))
    top_labels = (
        item_words.dropna(subset=label_col)
        .groupBy("word", label_col)
        .count()
        .select(
            "word",
            F.sum("count").over(word_window).alias("seen"),
            label_count.alias("first"),
            lead(label_count).over(rank_window).alias("second"),
            row_number().over(rank_window).alias("place"),
        )
        .filter(col("place") == 1)
    )

    def leave_one_out(candidate_col: str) -> Column:
        """Exclude this item from a candidate's count, negated so that ``least`` picks the best."""
        own_count = col(f"{candidate_col}.label").eqNullSafe(col(label_col)).cast("int")
        return struct(
            zero_if_null(own_count - col(f"{candidate_col}.count")).alias("negated"),
            f"{candidate_col}.label",
        )

    top_candidate = least(leave_one_out("first"), leave_one_out("second"))
    other_count = col("seen") - isnotnull(label_col).cast("int")
    vote_weight = F.pow(
        -top_candidate["negated"] / (other_count + 1), VOTE_SHARPNESS
    ).cast("decimal(18,17)")
    votes = (
        lookup(item_words, top_labels, "word")
        .groupBy(
            key_col,
            label_col,
            when(top_candidate["negated"] < 0, top_candidate["label"]).alias(
                "suggested"
            ),
        )
        .agg(F.sum(vote_weight).cast("double").alias("votes"))
    )
    best_suggestion = F.min(
        when(isnotnull("suggested"), struct(-col("votes"), "suggested"))
    )
    return votes.groupBy(key_col, label_col).agg(
        best_suggestion["suggested"].alias("suggested"),
        F.round(
            zero_if_null(F.max("votes") / (F.sum("votes") + CONFIDENCE_SMOOTHING)), 6
        ).alias("confidence"),
    )


def category_suggestions(spark: SparkSession, location: str) -> DataFrame:
    """Predict categories from product names, to fill missing values and flag incorrect ones."""
    shop = Shop(spark, location)
    known_categories = (
        shop.parsed(CATEGORIES).groupBy("id_categoria").agg(count("*").alias("listed"))
    )
    products = materialize(
        lookup(shop.products(), known_categories, "id_categoria")
        .groupBy("id_producto")
        .agg(
            F.min("nombre").alias("nombre"),
            F.min(when(isnotnull("listed"), col("id_categoria"))).alias("id_categoria"),
        )
        .dropna(subset="nombre")
    )
    suggestions = suggest_labels_by_word_vote(
        products, "id_producto", "nombre", "id_categoria"
    )
    return suggestions.toDF(
        "id_producto", "id_categoria", "categoria_sugerida", "confianza"
    )


def expense_type_suggestions(
    spark: SparkSession, location: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Classify new or unlabelled expenses as fixed or variable by description and amount.

    The model is trained on labelled expenses received by last month's close.
    """
    # Thermometer-encode the amount on a log2 scale, with one token per threshold reached.
    exponents = sequence(lit(0), floor(log2(F.abs("monto") + 1)))
    amount_tokens = transform(exponents, lambda exponent: concat(lit(">"), exponent))
    terms = concat(words("descripcion"), amount_tokens)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=WORD_BUCKETS
    )
    expenses = hashing_tf.transform(
        Shop(spark, location)
        .expenses()
        .dropna(subset=["id_gasto", "descripcion"])
        .withColumns({"terms": terms, "fixed": col("tipo") == "Fijo"})
    )
    is_training = isnotnull("tipo") & (
        col("recibido") <= timestamp_ntz_literal(get_close_time(run_time, -1))
    )
    scored = predict_probability(
        expenses.filter(is_training), expenses.filter(~is_training), "fixed", "p"
    )
    return scored.select(
        "id_gasto",
        "recibido",
        "tipo",
        when(col("p") >= 0.5, "Fijo").otherwise("Variable").alias("tipo_sugerido"),
        col("p").alias("probabilidad_fijo"),
    )
