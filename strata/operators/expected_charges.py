"""Expected insurance charges: a linear function of a person's data, fitted to earlier rows."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.reports import SMOKER_VALUE


def _inputs() -> dict[str, Column]:
    smokes = F.when(F.col("smoker").isNotNull(), (F.col("smoker") == F.lit(SMOKER_VALUE)).cast("double"))
    return {"age": F.col("age").cast("double"), "bmi": F.col("bmi").cast("double"), "children": F.col("children").cast("double"), "smoker": smokes}


def expected_charges(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """``rows`` with expected_charges, from the linear function that fits the ``earlier`` rows with the least squares.

    It depends on age, bmi, children and whether smoker is exactly 'yes'. Earlier
    rows that lack any of these or the charges don't count. The estimate is
    NULL where a row lacks one of the four, and everywhere without earlier rows.
    One pass sums up the products of the columns, which is all the fit needs.
    """
    inputs = _inputs()
    known = earlier.select(F.col("charges").cast("double").alias("charges"), *[c.alias(n) for n, c in inputs.items()]).dropna()
    if known.isEmpty():
        return rows.withColumn("expected_charges", F.lit(None).cast("double"))
    described = VectorAssembler(inputCols=list(inputs), outputCol="inputs").transform(known)
    fitted = LinearRegression(featuresCol="inputs", labelCol="charges", solver="normal").fit(described)
    estimate = F.lit(float(fitted.intercept))
    for factor, column in zip(fitted.coefficients, inputs.values()):
        estimate = estimate + F.lit(float(factor)) * column
    return rows.withColumn("expected_charges", estimate)
