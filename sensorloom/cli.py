"""Command-line interface. Commands map to library functions, and options to their parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorloom import catalog
from sensorloom.jobs import (
    archive,
    copies,
    decommission,
    end_to_end,
    enrichment,
    frames,
    registry,
    repair,
    rollups,
    write_back,
)
from sensorloom.models import (
    alarm_risk,
    behaviour,
    forecast,
    joint,
    sensor_type,
    virtual_sensor,
)
from sensorloom.session import build_session
from sensorloom.sources.topics import read_frames
from sensorloom.streaming import (
    activity,
    adaptive,
    alarms,
    fleet,
    ingest,
    retention,
    traffic,
    windows,
)
from sensorloom.streaming.app import StreamApp


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame | None:
    """Run a named query on a directory of input tables, and show or save its result."""
    result = catalog.queries()[name](spark, data_dir)
    return result.write.parquet(output) if output else result


# Job commands take a SparkSession, followed by paths and settings.
JOBS = (
    end_to_end.run_all,
    ingest.ingest,
    registry.load_registry,
    registry.record_history,
    fleet.apply_deliveries,
    enrichment.enrich_summaries,
    enrichment.enrich_slot,
    enrichment.sync_summaries,
    write_back.write_back,
    copies.copy_table,
    copies.preview_table,
    copies.compact_table,
    frames.validate_frames,
    frames.replay_archive,
    archive.compact_archive,
    archive.backfill_summary,
    archive.rebuild_detail,
    archive.expire_detail,
    repair.repair_archive,
    decommission.decommission_sensors,
    rollups.count_ingest,
    rollups.roll_up_summary,
    rollups.sketch_sensors,
    rollups.compress_history,
    forecast.backtest_forecast,
    joint.find_joint_anomalies,
    behaviour.cluster_sensors,
    sensor_type.classify_sensors,
    alarm_risk.train_alarm_risk,
    alarm_risk.score_alarm_risk,
    virtual_sensor.backtest_virtual_sensors,
    run_query,
)

# Streaming commands take a StreamApp and the inbound frames, followed by paths and settings.
STREAMS = (
    windows.summarize_timely,
    windows.summarize_sliding,
    windows.publish_summaries,
    windows.continue_totals,
    retention.continue_detail,
    fleet.keep_dashboard,
    alarms.publish_alarms,
    alarms.track_transitions,
    alarms.confirm_alarms,
    activity.track_sessions,
    activity.alert_on_silence,
    adaptive.score_adaptively,
    traffic.drop_resends,
    traffic.count_chatter,
    traffic.track_consumption,
    traffic.tap_readings,
    traffic.tap_summaries,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "sensorloom", description="Sensor telemetry on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list-queries", help="Name all queries.").set_defaults(
        function=None
    )
    for function in (*JOBS, *STREAMS):
        name = function.__name__.replace("_", "-")
        description = inspect.getdoc(function)
        command = commands.add_parser(
            name, help=_docstring_summary(function), description=description
        )
        command.set_defaults(function=function)
        if function in STREAMS:
            command.add_argument("--source", required=True, help="the inbound topic")
            command.add_argument(
                "--output", required=True, help="folder for the written tables"
            )
            command.add_argument(
                "--checkpoints", required=True, help="folder to resume from"
            )
            command.add_argument(
                "--live", action="store_true", help="keep running when drained"
            )
            command.add_argument(
                "--batch-limit", type=int, default=0, help="messages or files"
            )
        for parameter in inspect.signature(function).parameters.values():
            if (
                parameter.name not in ("spark", "app")
                and parameter.annotation != "DataFrame"
            ):
                _add_option(command, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    if function is None:
        for name, query in sorted(catalog.queries().items()):
            print(f"{name}: {_docstring_summary(query)}")
        return
    logging.basicConfig()
    logging.getLogger("sensorloom").setLevel(logging.INFO)
    run_command(build_session(f"sensorloom {function.__name__}"), function, options)


def run_command(spark: SparkSession, function: Callable, options: dict) -> None:
    if function in STREAMS:
        inbound = read_frames(spark, options.pop("source"), options.pop("batch_limit"))
        settings = {
            name: options.pop(name) for name in ("output", "checkpoints", "live")
        }
        with StreamApp(spark, **settings) as app:
            function(app, inbound, **options)
        return
    result = function(spark, **options)
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result:
        print(*result, sep="\n")


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is parameter.empty:
        command.add_argument(flag, required=True)
    elif isinstance(default, bool):
        command.add_argument(flag, action="store_true")
    elif default is None:
        command.add_argument(flag)
    else:
        command.add_argument(
            flag, default=default, type=type(default), help=f"default: {default}"
        )
