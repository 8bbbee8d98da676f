"""CLI for running individual monitoring stages, the full pipeline, and named queries."""

import argparse
import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext, suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from fleetpulse.config import DEFAULT_DAY, EARLIEST_PAIR, JOBS, AlertJob, SlidingWindow
from fleetpulse.plans.alerting.alert_files import read_alert_report, write_alert_report
from fleetpulse.plans.alerting.monitoring import run_monitoring
from fleetpulse.plans.catalog import QUERIES
from fleetpulse.sources.filesystem import FileSystem
from fleetpulse.sources.tables import threshold_set, write_table
from fleetpulse.sources.topics import Broker, KafkaBroker, TopicFolder
from fleetpulse.streaming.alerts import AlertChangeLog
from fleetpulse.streaming.landing import Landing
from fleetpulse.streaming.publishing import Publisher
from fleetpulse.streaming.refresh import AlertRefresh

_JOBS = {job.name: job for job in JOBS}
_ALL_WINDOWS = "all"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fleetpulse").setLevel(logging.INFO)
    options.run(options)


def _run_publish(options: argparse.Namespace) -> None:
    """Send each record of a wide CSV data set to the four topics."""
    publisher = Publisher(
        _get_spark_session(), options.folder, _broker(options), strict=options.strict
    )
    with _suppress_interrupt_if_continuous(options):
        publisher.run(options.dataset, options.every, multiline=options.multiline)
    print(
        f"published {publisher.published} records, quarantined {publisher.quarantined}"
    )


def _land(options: argparse.Namespace) -> None:
    """Append a job's two topics to their raw tables."""
    landing = Landing(
        _get_spark_session(), options.folder, _JOBS[options.job].layouts, options.format
    )
    with _suppress_interrupt_if_continuous(options):
        landing.run(_broker(options), options.every)
    for topic, count in sorted(landing.received.items()):
        print(f"{topic}: {count}")
    print(f"received {landing.received.total()} messages")


def _run_alerts(options: argparse.Namespace) -> None:
    """Turn a job's two raw tables, CSV or Parquet, into a sorted alert report."""
    spark = _get_spark_session()
    job = _job(options.job, options)
    write_result = write_alert_report(
        spark,
        job,
        options.first,
        options.second,
        options.output,
        day=options.day,
        single_file=options.single_file,
        multiline=options.multiline,
        quarantine=options.quarantine,
    )
    if options.show:
        report_df = read_alert_report(
            spark, job, options.output, multiline=write_result.multiline
        )
        report_df.orderBy("server_id", "window_start").show(
            options.show, truncate=False
        )
    print(f"wrote {write_result.rows} windows to {options.output}")


def _run_monitor(options: argparse.Namespace) -> None:
    """Take a wide CSV data set through topics and raw tables to the alert reports."""
    run_monitoring(
        _get_spark_session(),
        options.dataset,
        options.folder,
        [_job(name, options) for name in options.jobs],
        day=options.day,
        single_file=options.single_file,
        multiline=options.multiline,
    )
    print(f"wrote the reports to {options.folder}/reports")


def _run_refresh(options: argparse.Namespace) -> None:
    """Land new messages and bring the stored alerts up to date with them."""
    spark = _get_spark_session()
    job = _job(options.job, options)
    refresh = AlertRefresh(
        spark, options.folder, job, options.day, multiline=options.multiline
    )
    with _suppress_interrupt_if_continuous(options):
        refresh.run(_broker(options), options.every)
    refresh.changes().groupBy("change_kind").count().orderBy("change_kind").show()


def _run_watch(options: argparse.Namespace) -> None:
    """Keep alerts and a log of their changes current, straight from the topics."""
    change_log = AlertChangeLog(
        _get_spark_session(), options.folder, _job(options.job, options)
    )
    with _suppress_interrupt_if_continuous(options):
        change_log.run(_broker(options), options.every)
    changes_df = change_log.result()
    changes_df.orderBy(changes_df.window_start.desc(), "server_id").show(
        options.show, truncate=False
    )


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    result_df = QUERIES[options.name](_get_spark_session(), options.tables)
    if options.output:
        result_df = write_table(result_df, options.output)
    result_df.show(options.show, truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    """Name every query and say what it is for."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    builder = SparkSession.builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    )
    return (
        SparkSession.getActiveSession() or builder.appName("fleetpulse").getOrCreate()
    )


def _suppress_interrupt_if_continuous(
    options: argparse.Namespace,
) -> AbstractContextManager:
    """Treat Ctrl-C as a normal shutdown for continuous jobs and as a failure otherwise."""
    return suppress(KeyboardInterrupt) if options.every else nullcontext()


def _broker(options: argparse.Namespace) -> Broker:
    if options.kafka:
        kafka_options = dict(option.split("=", 1) for option in options.kafka_option)
        return KafkaBroker(_get_spark_session(), options.kafka, kafka_options)
    if options.every:
        # A continuous job may start before any messages are published.
        FileSystem(_get_spark_session(), options.topics).make_folder(options.topics)
    return TopicFolder(_get_spark_session(), options.topics)


def _job(name: str, options: argparse.Namespace) -> AlertJob:
    """Return the named built-in job with the CLI alert rule overrides applied."""
    job = _JOBS[name]
    thresholds = vars(options)
    if options.threshold_set:
        tables_dir, set_id = options.threshold_set
        thresholds = threshold_set(_get_spark_session(), tables_dir, int(set_id))
    first_window = options.first_window or job.first_window
    return replace(
        job.with_threshold_set(thresholds),
        window=SlidingWindow(options.window, options.slide),
        first_window=None if first_window == _ALL_WINDOWS else first_window,
        compare_rounded=not options.compare_raw,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetpulse", description="Fleet monitoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, *option_groups) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    publish = add_command("publish", _run_publish, _add_broker_options, _add_csv_option)
    publish.add_argument("dataset", help="a CSV file or a folder of them")
    publish.add_argument("folder", help="holds the quarantine and the progress")
    publish.add_argument(
        "--strict", action="store_true", help="fail at a faulty record"
    )

    land = add_command("land", _land, _add_subscriber_options)
    land.add_argument("--format", choices=("csv", "parquet"), default="csv")

    alerts = add_command(
        "alerts", _run_alerts, _add_rule_options, _add_report_options, _add_show_option
    )
    alerts.add_argument("job", choices=_JOBS)
    alerts.add_argument("first", help="the CPU or network table")
    alerts.add_argument("second", help="the memory or disk table")
    alerts.add_argument("output")
    alerts.add_argument(
        "--quarantine", metavar="FOLDER", help="for lines with a surplus cell"
    )

    monitor = add_command(
        "monitor", _run_monitor, _add_rule_options, _add_report_options
    )
    monitor.add_argument("dataset", help="a CSV file or a folder of them")
    monitor.add_argument("folder", help="receives the topics, raw tables and reports")
    monitor.add_argument("--jobs", nargs="+", choices=_JOBS, default=list(_JOBS))

    add_command(
        "refresh",
        _run_refresh,
        _add_subscriber_options,
        _add_rule_options,
        _add_day_option,
        _add_csv_option,
    )
    add_command(
        "watch",
        _run_watch,
        _add_subscriber_options,
        _add_rule_options,
        _add_show_option,
    )

    query = add_command("query", _run_query, _add_show_option)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument(
        "tables", help="the folder that holds the tables as NAME.parquet"
    )
    query.add_argument("--output", help="store the result here as Parquet")

    add_command("list", _list_queries)
    return parser


def _add_broker_options(parser: argparse.ArgumentParser) -> None:
    broker_group = parser.add_mutually_exclusive_group(required=True)
    broker_group.add_argument(
        "--topics", metavar="FOLDER", help="a folder that stands in for a broker"
    )
    broker_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka's bootstrap servers"
    )
    parser.add_argument(
        "--kafka-option", action="append", default=[], metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--every", help='keep running, with a batch every "10 seconds" or so'
    )


def _add_subscriber_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument("folder", help="holds the output and the progress")
    _add_broker_options(parser)


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    rule_group = parser.add_argument_group("alert rules")
    for signal in (signal for job in JOBS for signal in job.signals.values()):
        rule_group.add_argument(
            f"--{signal.layout.name}-threshold",
            type=float,
            default=signal.threshold,
            metavar="LIMIT",
            help=f"the limit for {signal.column} (default: %(default)s)",
        )
    rule_group.add_argument(
        "--threshold-set",
        nargs=2,
        metavar=("TABLES", "ID"),
        help="take all limits from this set in TABLES/threshold_sets.parquet",
    )
    rule_group.add_argument(
        "--window", type=int, default=SlidingWindow.size, metavar="SECONDS"
    )
    rule_group.add_argument(
        "--slide", type=int, default=SlidingWindow.slide, metavar="SECONDS"
    )
    rule_group.add_argument(
        "--first-window", help=f"HH:mm:ss, {EARLIEST_PAIR} or {_ALL_WINDOWS}"
    )
    rule_group.add_argument(
        "--compare-raw", action="store_true", help="compare before rounding"
    )


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--single-file", action="store_true", help="deliver one named file"
    )
    _add_day_option(parser)
    _add_csv_option(parser)


def _add_day_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--day",
        type=date.fromisoformat,
        default=DEFAULT_DAY,
        help="the date of the clock times",
    )


def _add_csv_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--multiline", action="store_true", help="cells may hold line breaks"
    )


def _add_show_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
