"""Command-line entry points for the batch and streaming jobs."""

from __future__ import annotations

import argparse

from trendwise.settings import DEFAULT_BEHAVIOR, DEFAULT_TOP_N, WindowSpec, parse_duration


def _window_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--behavior", default=DEFAULT_BEHAVIOR)
    parser.add_argument("--size", default="1 hour", help="window size, e.g. '1 hour' or 3600")
    parser.add_argument("--slide", default="5 minutes", help="window slide, e.g. '5 minutes' or 300")
    parser.add_argument("--top", type=int, default=DEFAULT_TOP_N)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trendwise")
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("report", "ranking", "sql"):
        job = commands.add_parser(name)
        job.add_argument("--input", required=True, help="table or folder of raw lines")
        job.add_argument("--input-format", default="parquet", choices=["parquet", "text"])
        job.add_argument("--output", required=True, help="folder for the job's tables")
        job.add_argument("--quarantine", action="store_true")
        job.add_argument("--console", action="store_true")
        _window_args(job)
    ingest = commands.add_parser("ingest")
    ingest.add_argument("--input", required=True)
    ingest.add_argument("--input-format", default="parquet", choices=["parquet", "text"])
    ingest.add_argument("--output", required=True, help="folder for the events and rejects tables")
    ingest.add_argument("--quarantine", action="store_true")
    stream = commands.add_parser("stream")
    stream.add_argument("--landing", required=True, help="folder where log files land")
    stream.add_argument("--output", required=True, help="folder for checkpoints and tables")
    stream.add_argument("--outputs", default="counts,ranking,reports")
    stream.add_argument("--delay", default="0 seconds", help="watermark delay")
    stream.add_argument("--close", action="store_true", help="input is complete: emit all open windows")
    stream.add_argument("--landing-format", default="parquet", choices=["parquet", "text"])
    _window_args(stream)
    topic = commands.add_parser("topic", help="stay subscribed to a topic and publish closed windows until stopped")
    topic.add_argument("--brokers", required=True)
    topic.add_argument("--topic", required=True)
    topic.add_argument("--group", help="beginning of the consumer group names")
    topic.add_argument("--output", required=True, help="folder for checkpoints and tables")
    topic.add_argument("--outputs", default="counts,ranking,reports")
    topic.add_argument("--delay", default="1 hour", help="watermark delay")
    topic.add_argument("--every", default="1 minute", help="time between micro-batches")
    topic.add_argument("--console", action="store_true")
    _window_args(topic)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"trendwise-{args.command}").getOrCreate()
    if args.command == "ingest":
        from trendwise.sources.lines import run_line_ingest
        run_line_ingest(spark, args.input, args.output, quarantine=args.quarantine, input_format=args.input_format)
        return
    spec = WindowSpec(parse_duration(args.size), parse_duration(args.slide))
    if args.command == "stream":
        from trendwise.streaming.hot_items import WindowRankingStream
        job = WindowRankingStream(spark, args.landing, args.output, tuple(args.outputs.split(",")),
                             behavior=args.behavior, spec=spec, n=args.top, delay=args.delay,
                             landing_format=args.landing_format)
        job.run_available()
        if args.close:
            job.close_input()
        return
    if args.command == "topic":
        from trendwise.sources.kafka import read_topic_stream
        from trendwise.streaming.hot_items import TopicWindowRankingStream
        job = TopicWindowRankingStream(
            spark, "", args.output, tuple(args.outputs.split(",")), behavior=args.behavior, spec=spec, n=args.top,
            delay=args.delay, publish="per_batch", console=args.console,
            records=lambda: read_topic_stream(spark, args.brokers, args.topic, group_id=args.group))
        job.start(args.every)
        spark.streams.awaitAnyTermination()
        return
    from trendwise.plans import jobs
    job = {"report": jobs.hot_items_report_job, "ranking": jobs.counts_with_sql_ranking_job,
           "sql": jobs.sql_hot_items_job}[args.command]
    job(spark, args.input, args.output, behavior=args.behavior, spec=spec, n=args.top, quarantine=args.quarantine,
        console=args.console, input_format=args.input_format)


if __name__ == "__main__":
    main()
