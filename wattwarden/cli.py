"""Find anomalies in fleets of electricity-load series."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wattwarden import defaults
from wattwarden.functions.clock import Period, epoch_micros
from wattwarden.operators import diagnostics
from wattwarden.operators.zscore import zscore_inclusive
from wattwarden.plans import ingest, models
from wattwarden.plans.comparison import comparison_table
from wattwarden.plans.dashboard import publish_dashboard
from wattwarden.plans.monitoring import STAGES, MonitoringRun
from wattwarden.plans.retraining import retrain_drifted
from wattwarden.queries.catalog import QUERIES
from wattwarden.session import build_session
from wattwarden.sources import schemas
from wattwarden.sources.csv import read_series_csv
from wattwarden.sources.inputs import Inputs
from wattwarden.sources.store import Table
from wattwarden.streaming.detector import LiveDetector
from wattwarden.streaming.followers import Alerts, DailyRates, StreakNotices
from wattwarden.streaming.job import read_file_stream


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(truncate=False)


def _require_table(table: Table) -> Table:
    if table.version() is None:
        raise SystemExit(f"There is no table at {table.path}; run `monitor` first")
    return table


def _read_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    readings, rejected_df = read_series_csv(spark, args.csv, args.series)
    if rejected_count := rejected_df.count():
        _show(f"Rejected {rejected_count} lines", rejected_df)
    return readings


def detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score one series from CSV files of time and load, and print its biggest anomalies."""
    scores = zscore_inclusive(_read_csv(spark, args), args.window, args.threshold)
    top_anomalies = diagnostics.top_anomalies(scores, args.top).orderBy("rank")
    _show("Totals", diagnostics.flag_summary(scores))
    _show("Biggest anomalies", top_anomalies.select("rank", "ts", "load_mw", "z_score"))


def analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run both detectors on one series from CSV files and build the dashboard in a new folder."""
    inputs = Inputs.create(
        _read_csv(spark, args),
        f"{args.output}/input",
        seq_len=args.seq_len,
        hidden_size=args.hidden_size,
        max_epochs=args.max_epochs,
    )
    MonitoringRun(
        spark, inputs.folder, args.output, args.now, Period(*args.stable)
    ).run()
    dashboard(spark, args)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the readings table from a time range of the feed."""
    table = ingest.StoredReadings(spark, f"{args.output}/readings")
    saved_count = ingest.load_history(
        Inputs(spark, args.input).feed(), table, args.start, args.stop
    )
    print(f"Saved {saved_count} readings")


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh, score, train, compare and report. Repeat with the same --now to resume."""
    run = MonitoringRun(spark, args.input, args.output, args.now, Period(*args.stable))
    print(f"Run for {args.now.isoformat()}")
    run.run([stage for stage in STAGES if stage in args.stages])
    _show("Rows per series", run.summary())


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard's tables from the comparison table of the latest monitoring run."""
    comparison_df = _require_table(
        comparison_table(spark, f"{args.output}/comparison")
    ).read()
    tables = publish_dashboard(
        comparison_df, f"{args.output}/dashboard", Period(*args.stable)
    )
    _show("Headline", tables["headline"])


def retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain the stored models whose series have drifted."""
    model_store = _require_table(models.model_store(spark, f"{args.output}/models"))
    readings = ingest.StoredReadings(spark, f"{args.output}/readings").loads()
    run_dir = f"{args.output}/retraining/{epoch_micros(args.now)}"
    registry = Inputs(spark, args.input).register()
    _show("Decisions", retrain_drifted(readings, registry, model_store, run_dir))


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score Parquet files of readings as they arrive, with alerts, streaks and daily rates."""
    handlers = [cls(spark, args.output) for cls in (Alerts, StreakNotices, DailyRates)]
    detector = LiveDetector(spark, args.output, handlers, args.window, args.threshold)
    stream = read_file_stream(
        spark, args.inbox, schemas.READINGS, max_files=args.max_files
    )
    detector.start(stream, args.every).awaitTermination()
    if late_count := detector.late.read().count():
        print(
            f"{late_count} readings came too late to be scored; see {detector.late.path}"
        )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query, and print its first rows or save all of them."""
    result = QUERIES[args.name](spark, args.input)
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(QUERIES[args.name].__doc__, result)


_TIMESTAMP_ARG_OPTIONS = {"type": datetime.fromisoformat, "metavar": "INSTANT"}
_ARGUMENTS = {
    "input": {"help": "folder of the input tables"},
    "output": {"help": "folder of the tables that the jobs keep"},
    "inbox": {"help": "folder to watch"},
    "csv": {"help": "a headed CSV file, or a folder of them"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--save": {"metavar": "PATH", "help": "a new folder for the result, as Parquet"},
    "--series": {"default": "load", "help": "name of the series"},
    "--window": {
        "type": int,
        "default": defaults.WINDOW,
        "help": "rows in the rolling window",
    },
    "--threshold": {
        "type": float,
        "default": defaults.Z_THRESHOLD,
        "help": "in deviations",
    },
    "--top": {"type": int, "default": defaults.TOP_K, "help": "anomalies to list"},
    "--seq-len": {
        "type": int,
        "default": defaults.SEQ_LEN,
        "help": "readings per model input",
    },
    "--hidden-size": {
        "type": int,
        "default": defaults.HIDDEN_SIZE,
        "help": "units per layer",
    },
    "--max-epochs": {
        "type": int,
        "default": defaults.MAX_EPOCHS,
        "help": "limit of the training",
    },
    "--start": {
        **_TIMESTAMP_ARG_OPTIONS,
        "required": True,
        "help": "first instant; UTC without an offset",
    },
    "--stop": {
        **_TIMESTAMP_ARG_OPTIONS,
        "required": True,
        "help": "first instant that is left out",
    },
    "--now": {
        **_TIMESTAMP_ARG_OPTIONS,
        "help": "the instant that the run is for; by default the present",
    },
    "--stable": {
        **_TIMESTAMP_ARG_OPTIONS,
        "nargs": 2,
        "default": defaults.STABLE_WEEK,
        "help": "a quiet period",
    },
    "--stages": {
        "nargs": "+",
        "choices": STAGES,
        "default": STAGES,
        "help": "run only these",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--max-files": {"type": int, "help": "files per micro-batch"},
}
_COMMANDS = {
    detect: ("csv", "--series", "--window", "--threshold", "--top"),
    analyse: (
        "csv",
        "output",
        "--series",
        "--stable",
        "--seq-len",
        "--hidden-size",
        "--max-epochs",
    ),
    load: ("input", "output", "--start", "--stop"),
    monitor: ("input", "output", "--stable", "--now", "--stages"),
    dashboard: ("output", "--stable"),
    retrain: ("input", "output", "--now"),
    watch: ("inbox", "output", "--window", "--threshold", "--every", "--max-files"),
    query: ("name", "input", "--save"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="wattwarden", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
        subparser.set_defaults(command=command, now=datetime.now(timezone.utc))
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattwarden").setLevel(logging.INFO)
    args.command(spark or build_session(args.master), args)
