"""Rain/snow classification from weather fields, for rows with a missing or unrecognized label."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from gaugeline.operators.weather import OFFSET_LAYOUT, validate_rows
from gaugeline.workspace import materialize_with_metrics

TYPES = ("rain", "snow")
# Hold out whole days to avoid leakage between highly correlated adjacent hours.
_TEST_DAY_STEP = 3


def classify_precipitation(df: DataFrame, max_depth: int = 4) -> DataFrame:
    """Return a ``predicted_type`` for every valid row in the offset layout.

    ``row_role`` marks each row as ``train``, ``test`` or ``unlabeled``. A shallow decision tree is
    used because its splits are robust to outliers, such as a pressure of 0. Without training data,
    the prediction defaults to rain.
    """
    day_of_month = "int(substr(formatted_date, 9, 2))"
    role_expr = f"""
        CASE WHEN known_type IS NULL THEN 'unlabeled'
            WHEN {day_of_month} % {_TEST_DAY_STEP} = 0 THEN 'test' ELSE 'train' END AS row_role"""
    features_expr = (
        f"array({', '.join(f'_{name}' for name in OFFSET_LAYOUT.fields)}) AS numbers"
    )
    is_training = "row_role = 'train'"
    examples, metrics = materialize_with_metrics(
        validate_rows(df, OFFSET_LAYOUT)
        .filter("reject_reason IS NULL")
        .withColumn(
            "known_type", when(col("precip_type").isin(*TYPES), col("precip_type"))
        )
        .selectExpr("row_id", role_expr, "known_type", features_expr),
        training=f"count_if({is_training})",
    )
    if metrics["training"]:
        label = (col("known_type") == TYPES[1]).cast("double")
        label_metadata = {"ml_attr": {"type": "nominal", "vals": list(TYPES)}}
        features = array_to_vector("numbers").alias("features")
        examples = examples.select(
            "*", features, label.alias("label", metadata=label_metadata)
        )
        tree = DecisionTreeClassifier(
            maxDepth=max_depth, maxBins=64, minInstancesPerNode=2, seed=0
        )
        predictions = tree.fit(examples.filter(is_training)).transform(examples)
    else:
        predictions = examples.withColumn("prediction", lit(0.0))
    predicted_type = when(col("prediction") == 1, TYPES[1]).otherwise(TYPES[0])
    return predictions.select(
        "row_id", "row_role", "known_type", predicted_type.alias("predicted_type")
    )
