"""Command-line interface. Each command runs a job function and exposes its parameters as options."""

import argparse
import dataclasses
import inspect
import json
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.clock import as_utc
from gaugeline.jobs import (
    climate_ingest,
    dashboard_refresh,
    downsample,
    graph_load,
    graph_reports,
    point_store,
    series_queries,
    traffic_export,
    traffic_reports,
    weather_ingest,
)
from gaugeline.plans import listing
from gaugeline.session import build_session
from gaugeline.sources import stored_table
from gaugeline.streaming import climate, traffic, web

COMMANDS: dict[str, Callable[..., Any]] = {
    "audit-climate": climate_ingest.audit_climate_files,
    "load-climate": climate_ingest.load_climate_files,
    "check-weather": weather_ingest.check_retention_fit,
    "load-weather": weather_ingest.load_weather_files,
    "reconcile-weather": weather_ingest.reconcile_weather_files,
    "store-points": point_store.store_points,
    "store-records": point_store.store_records,
    "expire": point_store.enforce_retention,
    "export-lines": point_store.export_line_protocol,
    "import-lines": point_store.import_line_protocol,
    "refresh-dashboard": dashboard_refresh.refresh_dashboard,
    "records": series_queries.read_records,
    "window-means": series_queries.window_means,
    "chart-means": series_queries.chart_means,
    "anomalies": series_queries.find_anomalies,
    "gaps": series_queries.find_gaps,
    "completeness": series_queries.report_completeness,
    "write-delays": series_queries.report_write_delays,
    "latest": series_queries.latest_values,
    "analyse-series": series_queries.analyse_series,
    "downsample-backfill": downsample.backfill_means,
    "downsample-task": downsample.run_downsample_task,
    "downsample-repair": downsample.repair_late_means,
    "rollup": downsample.build_rollup_tiers,
    "publish-traffic": traffic_export.publish_export,
    "total-traffic": traffic_export.total_export_windows,
    "merge-traffic": traffic_export.merge_export_records,
    "analyse-traffic": traffic_reports.analyse_export,
    "extract-traffic": traffic_reports.extract_rows,
    "partition-lag": traffic_reports.report_partition_lag,
    "watermark-losses": traffic_reports.report_watermark_losses,
    "stream-window-totals": traffic.stream_window_totals,
    "rejected-messages": traffic.read_rejected_messages,
    "stream-decode": traffic.stream_decode,
    "stream-lateness": traffic.stream_lateness,
    "stream-deduplicated-totals": traffic.stream_deduplicated_totals,
    "stream-sliding-totals": traffic.stream_sliding_totals,
    "stream-spells": traffic.stream_sensor_spells,
    "stream-upsert": climate.stream_upsert,
    "stream-downsample": climate.stream_downsample,
    "stream-latest": climate.stream_latest,
    "alert-baselines": climate.store_alert_baselines,
    "stream-alerts": climate.stream_alerts,
    "stream-in-degrees": web.stream_in_degrees,
    "in-degrees": web.read_in_degrees,
    "load-edges": graph_load.load_edge_list,
    "audit-citations": graph_load.audit_citation_files,
    "import-citations": graph_load.import_citation_files,
    "trial-graph": graph_load.cut_trial_graph_from_files,
    "in-degree-distribution": graph_reports.report_in_degree_distribution,
    "top-destinations": graph_reports.report_top_destinations,
    "neighbors": graph_reports.find_neighbors,
    "centrality": graph_reports.rank_by_in_degree,
    "shortest-path": graph_reports.find_shortest_path,
    "analyse-graph": graph_reports.analyse_graph,
    "read-table": stored_table.read_rows,
    "unused-paths": stored_table.unused_paths,
    "query": listing.run_query,
    "list-queries": listing.describe_queries,
}

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days", "w": "weeks"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``10s``, ``15m`` or ``30d``."""
    match = re.fullmatch(f"([0-9]+)([{''.join(_UNITS)}])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration such as 10s, 15m, 1h or 30d"
        )
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def time(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    return as_utc(datetime.fromisoformat(text))


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if param_type is bool:
        type_kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        converter = {timedelta: duration, datetime: time}.get(param_type, param_type)
        type_kwargs = {"type": converter, "metavar": converter.__name__.upper()}
    if parameter.default is parameter.empty:
        default_kwargs = {"required": True}
    else:
        default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}", **type_kwargs, **default_kwargs
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gaugeline", description="Run a Spark job.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        signature = inspect.signature(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in signature.parameters.values():
            if parameter.annotation is not SparkSession:
                _add_option(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="a new Parquet folder for the whole result"
            )
    return parser


def _output_result(result: Any, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, tuple):
        for name, value in result._asdict().items():
            print(f"{name}:")
            _output_result(value, None)
    elif result is not None:
        print(json.dumps(result, default=dataclasses.asdict, indent=2))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    output_path = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugeline").setLevel(logging.INFO)
    if "spark" in inspect.signature(job).parameters:
        options["spark"] = SparkSession.getActiveSession() or build_session()
    try:
        _output_result(job(**options), output_path)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"gaugeline: {error}", file=sys.stderr)
        return 1
    return 0
