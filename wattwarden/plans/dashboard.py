"""Build the dashboard tables from the stored comparison table."""

from functools import partial

from pyspark.sql import DataFrame

from wattwarden.functions.clock import Period
from wattwarden.operators import comparison, residuals
from wattwarden.operators.segments import ensure_segmented
from wattwarden.plans.comparison import as_flags
from wattwarden.session import materialize, run_concurrently
from wattwarden.sources.store import publish

_DETAIL_COLUMNS = ("ts", "load_mw", "lstm_prediction", "residual", "residual_z")


def publish_dashboard(
    comparison_df: DataFrame, output_dir: str, stable_period: Period
) -> dict[str, DataFrame]:
    """Overwrite each dashboard table in ``output_dir`` and return the tables keyed by name."""
    flags_df = as_flags(comparison_df).select(
        "series_id", *_DETAIL_COLUMNS, "z_flag", "model_flag"
    )
    flags_df = ensure_segmented(materialize(flags_df))
    ranked_df = residuals.rank_anomalies(flags_df, "model_flag")
    tables = {
        "headline": comparison.headline(flags_df),
        "scorecard": comparison.scorecard(flags_df, stable_period),
        "head_to_head": comparison.head_to_head(flags_df, stable_period),
        "weekdays": comparison.compare_weekdays(flags_df),
        "chart_points": comparison.chart_points(flags_df),
        "residual_band": residuals.summarize_residual_bands(flags_df),
        "anomalies": ranked_df.select("series_id", "rank", *_DETAIL_COLUMNS),
    }
    write_jobs = (
        partial(publish, df, f"{output_dir}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(comparison_df.sparkSession, *write_jobs)))
