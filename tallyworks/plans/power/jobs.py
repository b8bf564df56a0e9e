"""Power load jobs that read the hourly export and write CSV reports.

An export without a ``zone_id`` column is treated as a single zone with ID 1. ``load_title`` is the
header of its load column.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit

from tallyworks.errors import InputError
from tallyworks.operators.cleaning import normalize_title
from tallyworks.operators.timeseries.anomalies import anomaly_summary, clip_outliers
from tallyworks.plans.power.backtest import (
    BOOSTED_TREES,
    HORIZON_HOURS,
    Backtest,
    rank_models,
)
from tallyworks.plans.power.load import (
    HOUR_KEY,
    LOAD_SERIES,
    LOAD_HOURS,
    count_repairs,
    hourly_load,
)
from tallyworks.sources.delimited import CsvOptions, file_order
from tallyworks.sources.reports import JobResult, publish, write_report
from tallyworks.storage import measure


def clean_load(
    spark: SparkSession,
    load: str,
    output: str,
    load_title: str = "load_mw",
    csv_options: CsvOptions | None = None,
) -> JobResult:
    """Write repaired, clipped load to OUTPUT/hours and an outlier summary to OUTPUT/anomalies."""
    raw = _read_load_export(spark, load, load_title, csv_options)
    flagged = clip_outliers(hourly_load(raw), LOAD_SERIES)
    write_report(
        anomaly_summary(flagged, LOAD_SERIES), f"{output}/anomalies", LOAD_SERIES.keys
    )
    cleaned = flagged.selectExpr(*HOUR_KEY, "clipped AS load_mw", "is_anomaly")
    return publish(cleaned, f"{output}/hours", HOUR_KEY, **count_repairs(raw))


def forecast_leaderboard(
    spark: SparkSession,
    load: str,
    output: str,
    horizon: int = HORIZON_HOURS,
    boosted_trees: int = BOOSTED_TREES,
    load_title: str = "load_mw",
    csv_options: CsvOptions | None = None,
) -> JobResult:
    """Rank three forecasting models on each zone's last HORIZON hours, writing OUTPUT/leaderboard.

    Also writes the forecasts to OUTPUT/forecasts and the boosted model's feature importances to
    OUTPUT/importances. Boosting uses early stopping, with at most BOOSTED_TREES trees.
    """
    if horizon < 1:
        raise InputError("The horizon must be at least one hour.")
    raw = _read_load_export(spark, load, load_title, csv_options)
    backtest = Backtest(hourly_load(raw), horizon, boosted_trees)
    metrics = count_repairs(raw) | measure(
        backtest.series, clipped_hours=count_if("is_anomaly")
    )

    forecasts = publish(backtest.forecasts(), f"{output}/forecasts").table
    write_report(
        backtest.boosted_model.importances(),
        f"{output}/importances",
        ["importance_rank"],
    )
    ranked = rank_models(forecasts)
    return publish(
        ranked, f"{output}/leaderboard", ["zone_id", "model_rank"], **metrics
    )


def _read_load_export(
    spark: SparkSession, path: str, load_title: str, options: CsvOptions | None
) -> DataFrame:
    aliases = {**LOAD_HOURS.aliases, normalize_title(load_title): "load_mw"}
    raw = replace(LOAD_HOURS, aliases=aliases).read(spark, path, options)
    defaults = {"row_id": file_order(), "zone_id": lit(1).cast("long")}
    return raw.withColumns(
        {name: defaults[name] for name in defaults if name not in raw.columns}
    )
