"""Linear regression of AQI on weather, to separate the effect of humidity from temperature and pressure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    least,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from airstrata import schemas
from airstrata.functions.stats import ROUNDING_TOLERANCE, is_finite, has_variation

# Predictors are treated as collinear if the determinant of their correlation matrix is below this threshold.
COLLINEARITY_THRESHOLD = 1e-11


def fit_weather_regression(mart: DataFrame) -> DataFrame:
    """Return one row with the OLS coefficients, RMSE and R². All are null if there is no unique solution.

    Means and covariances are computed in a single pass. Unlike raw sums of squares, they do not lose precision
    to the large mean of pressure. The three normal equations are then solved by Cramer's rule.
    """
    predictors = [f"{name}_avg" for name in schemas.WEATHER_VALUES]
    moments = mart.agg(
        count("*").alias("mart_rows"),
        least(*(has_variation(x, ROUNDING_TOLERANCE) for x in predictors)).alias(
            "predictors_vary"
        ),
        has_variation("aqi").alias("aqi_varies"),
        var_pop("aqi").alias("aqi_variance"),
        *(avg(x).alias(f"{x}_mean") for x in (*predictors, "aqi")),
        *(
            array(*(covar_pop(x, y) for y in predictors)).alias(f"{x}_covariances")
            for x in (*predictors, "aqi")
        ),
    )
    *cov_matrix, aqi_covariances = (
        [col(f"{x}_covariances")[i] for i in range(3)] for x in (*predictors, "aqi")
    )
    determinant = _determinant(cov_matrix)
    scale = cov_matrix[0][0] * cov_matrix[1][1] * cov_matrix[2][2]
    is_full_rank = (
        col("predictors_vary")
        & is_finite(determinant)
        & (determinant > COLLINEARITY_THRESHOLD * scale)
    )
    slopes = {}
    for i, name in enumerate(schemas.WEATHER_VALUES):
        numerator = _determinant(
            [*cov_matrix[:i], aqi_covariances, *cov_matrix[i + 1 :]]
        )
        slopes[f"{name}_coef"] = when(is_full_rank, try_divide(numerator, determinant))
    intercept = col("aqi_mean") - sum(
        col(slope) * col(f"{x}_mean") for slope, x in zip(slopes, predictors)
    )
    explained_variance = sum(
        col(slope) * covariance for slope, covariance in zip(slopes, aqi_covariances)
    )
    residual_variance = F.abs(col("aqi_variance") - explained_variance)
    return moments.withColumns(slopes).select(
        "mart_rows",
        intercept.alias("intercept"),
        *slopes,
        sqrt(residual_variance).alias("rmse"),
        when(
            col("aqi_varies"), 1 - try_divide(residual_variance, "aqi_variance")
        ).alias("r_squared"),
    )


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
