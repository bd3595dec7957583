"""Compare forecasting models by their accuracy on a held-out year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.models.ensemble import FORECASTERS, run_all_forecasters
from casecast.models.selection import TIE_TOLERANCE
from casecast.operators.series import series_window
from casecast.schemas import LAST_REPORTED_YEAR, SERIES_KEYS
from casecast.sources.files import materialize


def rank_forecasters(
    points: DataFrame, test_yr: int = LAST_REPORTED_YEAR, lead_years: int = 2
) -> DataFrame:
    """Backtest each forecaster on ``test_yr`` at a horizon of ``lead_years`` and return one row per model.

    Only series that every model can forecast are included. ``log_error`` is the mean absolute error of
    ``ln(1 + cases)``, so large series do not dominate. ``n_best`` counts series where the model won or tied for best.
    """
    points = materialize(points, "points")
    train_points = points.filter(F.col("yr") <= test_yr - lead_years)
    actuals = points.filter((F.col("yr") == test_yr) & (F.col("cases") >= 0))
    error = F.col("error")
    return (
        run_all_forecasters(train_points, test_yr)
        .join(actuals, list(SERIES_KEYS))
        .withColumn("error", F.abs(F.log1p("predicted_cases") - F.log1p("cases")))
        .withColumns(
            {
                "n_models": F.count("*").over(series_window()),
                "least": F.min(error).over(series_window()),
            }
        )
        .filter(F.col("n_models") == len(FORECASTERS))
        .groupBy("model")
        .agg(
            F.count("*").alias("n_series"),
            F.avg(error).alias("log_error"),
            F.count_if(error <= F.col("least") + TIE_TOLERANCE).alias("n_best"),
        )
    )
