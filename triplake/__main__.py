"""Command line: run one layer of the pipeline as a streaming query.

    python -m triplake produce --root R --rows 1000          # synthetic messages to R's landing folder
    python -m triplake bronze  --root R [--brokers B --topic T | --source DIR]
    python -m triplake silver  --root R [--bounded-dedup]
    python -m triplake gold    --root R

Tables go to R/tables/<layer>/<dataset>, checkpoints to R/checkpoints/<layer>/<dataset>.
By default a query runs until stopped, with a 10-second trigger; --available-now
processes what is there and exits, which suits scheduled runs. Each micro-batch's report
is printed as a line of JSON.
"""

from __future__ import annotations

import argparse

from triplake.session import build_session
from triplake.workspace import Layout


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="triplake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("layer", choices=["produce", "bronze", "silver", "gold"])
    parser.add_argument("--root", required=True, help="folder shared by the cluster for tables and checkpoints")
    parser.add_argument("--dataset", default="taxi_trips")
    parser.add_argument("--master", default=None)
    parser.add_argument("--format", default="parquet", help="table format, such as parquet, orc or delta")
    parser.add_argument("--trigger", default="10 seconds", help="micro-batch interval")
    parser.add_argument("--available-now", action="store_true", help="process what is available, then stop")
    parser.add_argument("--brokers", help="Kafka bootstrap servers (bronze reads the topic)")
    parser.add_argument("--topic", default="taxi_trips")
    parser.add_argument("--starting-offsets", default="earliest")
    parser.add_argument("--max-offsets-per-trigger", type=int, default=None)
    parser.add_argument("--source", help="folder of message files (bronze, when no broker is given)")
    parser.add_argument("--glob", default=None, help="file name filter within --source")
    parser.add_argument("--bounded-dedup", action="store_true", help="forget trip ids once the watermark passes them")
    parser.add_argument("--salt-buckets", type=int, default=8, help="spread hot trip ids over this many tasks")
    parser.add_argument("--rows", type=int, default=600, help="messages to produce")
    parser.add_argument("--seed", type=int, default=42)
    parser.add_argument("--events-per-second", type=float, default=10.0, help="event-time spacing of produced messages")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    from triplake.sources.messages import publish_messages, publish_to_kafka, read_kafka_stream, read_message_stream
    from triplake.sources.tables import table_format
    from triplake.streaming import jobs
    from triplake.streaming.batches import batch_reports

    args = parse_args(argv)
    spark = build_session(args.master, app_name=f"triplake-{args.layer}", checkpoint_dir=f"{args.root}/spark-checkpoints")
    layout = Layout(root=args.root, dataset=args.dataset)
    if args.layer == "produce":
        from triplake.operators.synth import generate_trip_messages

        messages = generate_trip_messages(spark, args.rows, seed=args.seed, events_per_second=args.events_per_second)
        if args.brokers:
            publish_to_kafka(messages, args.brokers, args.topic)
        else:
            publish_messages(messages, layout.landing())
        return
    every = None if args.available_now else args.trigger
    with table_format(spark, args.format):
        if args.layer == "bronze":
            if args.brokers:
                source = read_kafka_stream(spark, args.brokers, args.topic, args.starting_offsets, args.max_offsets_per_trigger)
            else:
                source = read_message_stream(spark, args.source or layout.landing(), glob=args.glob)
            query = jobs.start_bronze(source, layout, every)
        elif args.layer == "silver":
            query = jobs.start_silver(spark, layout, args.bounded_dedup, args.salt_buckets, every)
        else:
            query = jobs.start_hourly_demand(spark, layout, every)
        for reports in batch_reports(query):
            print(*reports, sep="\n", flush=True)


if __name__ == "__main__":
    main()
