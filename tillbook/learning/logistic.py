"""Logistic regression with a fallback for empty or single-class training data."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit


def predict_probability(
    training_df: DataFrame, scoring_df: DataFrame, label_col: str, into: str
) -> DataFrame:
    """Fit on ``training_df`` and add the probability of the boolean label to ``scoring_df``.

    Both DataFrames must have a ``features`` vector column.
    """
    num_rows, num_positive = training_df.agg(count("*"), count_if(label_col)).first()
    if num_positive in (0, num_rows):
        return scoring_df.withColumn(into, lit((num_positive + 1) / (num_rows + 2)))
    model_input = training_df.select("features", col(label_col).cast("double"))
    model = LogisticRegression(labelCol=label_col, regParam=0.01, tol=1e-4).fit(
        model_input
    )
    probability = F.round(vector_to_array("probability")[1], 6)
    return model.transform(scoring_df).select(
        *scoring_df.columns, probability.alias(into)
    )
