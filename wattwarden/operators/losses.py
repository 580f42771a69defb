"""Training losses as DataFrame operations: batch losses for any forecast, and early stopping."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, coalesce, col, count, lit, when

from wattwarden.defaults import BATCH_SIZE, PATIENCE, SEQ_LEN, TRAIN_FRACTION
from wattwarden.functions.numeric import finite_or_null, minmax_range, residual
from wattwarden.operators.features import load_extremes, split_and_batch
from wattwarden.operators.residuals import prepare_forecasts_for_join
from wattwarden.operators.segments import SegmentPlan


def compute_split_losses(
    readings: DataFrame,
    forecasts: DataFrame,
    seq_len: int = SEQ_LEN,
    train_fraction: float = TRAIN_FRACTION,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Compute the training loss of forecasts per series and split, in min-max scaled units.

    ``loss`` is the mean of the per-batch MSEs, so a partial last batch has more weight than in ``mse``.
    """
    segment_plan = SegmentPlan.plan_together([readings, forecasts], seq_len)
    examples = (
        segment_plan.gather(
            readings, seq_len, beside=[prepare_forecasts_for_join(forecasts)]
        )
        .withColumn("number", F.row_number().over(segment_plan.window))
        .withColumn("square", F.pow(residual("load_mw", "forecast_mw"), 2))
        .filter((col("number") > seq_len) & col("square").isNotNull())
    )
    split_losses = (
        split_and_batch(examples, train_fraction, batch_size)
        .groupBy("series_id", "split", "batch_id")
        .agg(count("*").alias("size"), F.sum("square").alias("squares"))
        .groupBy("series_id", "split")
        .agg(
            F.sum("size").alias("examples"),
            count("*").alias("batches"),
            (F.sum("squares") / F.sum("size")).alias("mse"),
            avg(col("squares") / col("size")).alias("loss"),
        )
    )
    scaled_metrics = {
        name: col(name) / minmax_range() / minmax_range() for name in ("mse", "loss")
    }
    return (
        split_losses.join(load_extremes(readings), "series_id")
        .withColumns(scaled_metrics)
        .drop("data_min", "data_max")
    )


def early_stopping(history: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Return each logged run's best epoch and the epoch at which it would have stopped.

    Only a finite loss strictly below all earlier ones is an improvement; a run stops after
    ``patience`` logged epochs without one.
    """
    run_window = Window.partitionBy("series_id", "run_id").orderBy("epoch")
    epoch = col("epoch")
    loss = col("loss")
    row_number = col("number")
    prior_best_loss = F.min(loss).over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_improvement = loss < coalesce(prior_best_loss, lit(float("inf")))
    last_improvement = coalesce(
        F.max(when(col("improves"), row_number)).over(run_window), lit(0)
    )
    already_stopped = F.max("gives_up").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    epochs_until_stop = (
        history.select(
            "series_id", "run_id", epoch, finite_or_null("val_loss").alias("loss")
        )
        .distinct()
        .withColumns(
            {"number": F.row_number().over(run_window), "improves": is_improvement}
        )
        .withColumn("gives_up", row_number - last_improvement >= patience)
        .withColumn("is_seen", ~already_stopped.eqNullSafe(True))
        .filter("is_seen")
    )
    return epochs_until_stop.groupBy("series_id", "run_id").agg(
        F.max(when(col("improves"), epoch)).alias("best_epoch"),
        F.min(loss).alias("best_val_loss"),
        F.max(epoch).alias("stop_epoch"),
        bool_or("gives_up").alias("stopped_early"),
    )
