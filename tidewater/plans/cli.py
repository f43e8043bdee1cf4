"""Command-line entry points for the three streaming jobs.

    tidewater click-count --input-folder F --input-topic click_topic \\
        --output OUT [--event-time] [--checkpointing DIR] [--continuous]
    tidewater spend-report --input-folder F --input-topic txn_topic \\
        --table OUT --checkpointing DIR [--history F] [--tumbling] [--continuous]
    tidewater spend-dashboard --table REPORT --output PANEL \\
        --checkpointing DIR [--every "5 seconds"]
    tidewater generate clicks|payments --output TOPIC --checkpointing DIR \\
        [--rows-per-batch N] [--every "1 second"] [--kafka-servers HOSTS]
    tidewater payment-totals --input-folder F --input-topic pay_topic \\
        --index OUT --checkpointing DIR [--documents F] [--starting latest] [--continuous]

Without ``--continuous`` a job consumes what the topic holds and stops;
with it, the job keeps running (the click job triggers every second, the
spend job checkpoints every 10 s).  Without ``--checkpointing`` the click job
keeps its offsets and state in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidewater.session import scratch_dir, use_utc
from tidewater.operators import generate, serving
from tidewater.operators.publish import to_envelope
from tidewater.streaming import clicks, payments, spend
from tidewater.streaming import serving as serving_streams
from tidewater.streaming.runner import start_to_files, start_to_kafka


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tidewater")
    sub = p.add_subparsers(dest="job", required=True)
    c = sub.add_parser("click-count")
    c.add_argument("--input-folder", help="folder of stored topics (when not reading Kafka)")
    c.add_argument("--kafka-servers", help="read (and for click-count write) Kafka topics instead")
    c.add_argument("--input-topic", default="click_topic")
    c.add_argument("--output", required=True)
    c.add_argument("--quarantine")
    c.add_argument("--event-time", action="store_true")
    c.add_argument("--finished", action="store_true",
                   help="the topic gets no more records: emit its last windows of arrival time too")
    c.add_argument("--guard", nargs=2, metavar=("AHEAD", "BEHIND"),
                   help='set aside clicks dated outside these bounds of their append time, e.g. "1 minute" "1 hour"')
    c.add_argument("--checkpointing", metavar="DIR")
    c.add_argument("--continuous", action="store_true")
    s = sub.add_parser("spend-report")
    s.add_argument("--input-folder", help="folder of stored topics (when not reading Kafka)")
    s.add_argument("--kafka-servers", help="read (and for click-count write) Kafka topics instead")
    s.add_argument("--input-topic", default="txn_topic")
    s.add_argument("--table", required=True)
    s.add_argument("--history", help="folder holding spend_history.parquet to seed the table")
    s.add_argument("--quarantine")
    s.add_argument("--checkpointing", metavar="DIR", required=True)
    s.add_argument("--tumbling", action="store_true")
    s.add_argument("--max-lateness", help='bound the report state, e.g. "7 days"; older rows stop counting')
    s.add_argument("--continuous", action="store_true")
    d = sub.add_parser("spend-dashboard")
    d.add_argument("--table", required=True, help="the keyed spend report table")
    d.add_argument("--output", required=True, help="snapshot table of the gauge panel")
    d.add_argument("--checkpointing", metavar="DIR", required=True)
    d.add_argument("--every", default="5 seconds")
    g = sub.add_parser("generate", help="publish a generated click or payment stream")
    g.add_argument("kind", choices=["clicks", "payments"])
    g.add_argument("--output", required=True, help="topic folder, or topic name with --kafka-servers")
    g.add_argument("--kafka-servers")
    g.add_argument("--checkpointing", metavar="DIR", required=True)
    g.add_argument("--rows-per-batch", type=int, default=1000)
    g.add_argument("--every", default="1 second")
    g.add_argument("--seed", type=int, default=42)
    y = sub.add_parser("payment-totals")
    y.add_argument("--input-folder", help="folder of stored topics (when not reading Kafka)")
    y.add_argument("--kafka-servers", help="read (and for click-count write) Kafka topics instead")
    y.add_argument("--input-topic", default="pay_topic")
    y.add_argument("--index", required=True)
    y.add_argument("--documents", help="folder holding pay_index_docs.parquet to seed the index")
    y.add_argument("--quarantine")
    y.add_argument("--checkpointing", metavar="DIR", required=True)
    y.add_argument("--starting", default="earliest", choices=["earliest", "latest"])
    y.add_argument("--continuous", action="store_true")
    return p


def start_generator(spark: SparkSession, args):
    """Keep publishing generated records, ``rows_per_batch`` every ``every``."""
    import datetime as dt
    ids = generate.id_stream(spark, args.rows_per_batch)
    if args.kind == "clicks":
        rows, topic, offset = generate.clicks_from_ids(ids), "click-input", "id"
    else:
        start = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
        rows, topic, offset = generate.payments_from_ids(ids, start, args.seed), "pay-json", "orderId"
    records = to_envelope(rows, "value", topic=topic, offset=offset)
    trigger = {"processingTime": args.every}
    if args.kafka_servers:
        return start_to_kafka(records, args.kafka_servers, args.output, args.checkpointing, trigger)
    return start_to_files(records, args.output, args.checkpointing, trigger=trigger)


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job not in ("spend-dashboard", "generate") and not (args.input_folder or args.kafka_servers):
        parser.error("give --input-folder or --kafka-servers")
    spark = SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate()
    use_utc(spark)
    if args.job == "click-count":
        checkpoint = args.checkpointing or scratch_dir(spark, "click-count")
        trigger = {"processingTime": "1 second"} if args.continuous else None
        clicks.run_click_event_count(spark, args.input_folder, args.input_topic, args.output, checkpoint,
                                     quarantine=args.quarantine, event_time=args.event_time, trigger=trigger,
                                     timeout_s=None, kafka_servers=args.kafka_servers,
                                     finished=args.finished, guard=args.guard)
    elif args.job == "spend-report":
        history = spark.read.parquet(f"{args.history.rstrip('/')}/spend_history.parquet") if args.history else None
        spend.run_spend_report(spark, args.input_folder, args.input_topic, args.table, args.checkpointing,
                               history=history, quarantine=args.quarantine, tumbling=args.tumbling,
                               max_lateness=args.max_lateness, kafka_servers=args.kafka_servers,
                               trigger=spend.CHECKPOINT_EVERY if args.continuous else None,
                               timeout_s=None)
    elif args.job == "generate":
        start_generator(spark, args).awaitTermination()
    elif args.job == "spend-dashboard":
        report = spend.report_table(args.table)

        def panel(session: SparkSession):
            return serving.spend_dashboard(report.read(session))

        serving_streams.start_refresh(spark, panel, serving_streams.snapshot_table(args.output),
                                      args.checkpointing, args.every).awaitTermination()
    else:
        docs = spark.read.parquet(f"{args.documents.rstrip('/')}/pay_index_docs.parquet") if args.documents else None
        payments.run_province_totals(spark, args.input_folder, args.input_topic, args.index, args.checkpointing,
                                     docs=docs, quarantine=args.quarantine, starting=args.starting,
                                     trigger={"processingTime": "1 second"} if args.continuous else None,
                                     timeout_s=None,
                                     kafka_servers=args.kafka_servers)


if __name__ == "__main__":
    main()
