"""Command line for the jobs: ``python -m newsflow.cli <command> ...``.

Commands map one to one onto the job entry points:

* ``ingest``   landed pages -> section dictionary, quarantine, training topic
* ``publish``  newest articles of a date range -> scoring topic
* ``archive``  training topic -> headerless CSV corpus (a stream)
* ``train``    corpus -> feature bundle, both models, metrics log
* ``score``    scoring topic -> named predictions of both models (a stream)
* ``metrics``  scoring topic -> per-batch metrics (a stream)
* ``running``  scoring topic -> running totals per model (a stream)
* ``dedup``    topic -> records without redeliveries (a stream)

Streams run until caught up (``--trigger`` omitted) or every ``--trigger`` interval.
Topics are folders unless ``--kafka-servers`` is given.
"""

from __future__ import annotations

import argparse

from newsflow.plans import ingest, training
from newsflow.session import build_session
from newsflow.streaming import archive, dedup, metrics, score
from newsflow.streaming.runner import run_to_end


def _kafka(args) -> dict | None:
    return {"kafka.bootstrap.servers": args.kafka_servers} if args.kafka_servers else None


def _stream_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--source", required=True, help="topic folder (or topic name with --kafka-servers)")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-per-trigger", type=int, default=1000)
    p.add_argument("--trigger", default=None, help="processing interval such as '1 second'; default: catch up and stop")


def parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="newsflow")
    ap.add_argument("--master", default=None)
    ap.add_argument("--kafka-servers", default=None)
    sub = ap.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest")
    p.add_argument("--landing", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--dictionary", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--topic", default="news-train")

    p = sub.add_parser("publish")
    p.add_argument("--landing", required=True)
    p.add_argument("--dictionary", required=True)
    p.add_argument("--from-date", required=True)
    p.add_argument("--to-date", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--topic", default="news-score")
    p.add_argument("-n", type=int, default=200)

    p = sub.add_parser("archive")
    _stream_args(p)
    p.add_argument("--archive", required=True)
    p.add_argument("--topic", default="news-train")

    p = sub.add_parser("train")
    p.add_argument("--corpus", required=True)
    p.add_argument("--corpus-format", choices=["parquet", "csv"], default="parquet")
    p.add_argument("--models", required=True)
    p.add_argument("--run-id", required=True)
    p.add_argument("--log", default=None)
    p.add_argument("--overwrite", action="store_true")

    for name in ("score", "metrics", "running"):
        p = sub.add_parser(name)
        _stream_args(p)
        p.add_argument("--models", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--topic", default="news-score")
        if name == "score":
            p.add_argument("--sections", required=True, help="Parquet table of (code, category)")

    p = sub.add_parser("dedup")
    _stream_args(p)
    p.add_argument("--output", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--topic", default=None)
    p.add_argument("--expected-partitions", type=int, help="Partitions of the topic; needed for Kafka")
    return ap


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(f"newsflow-{args.command}", master=args.master)
    kafka = _kafka(args)
    if args.command == "ingest":
        ingest.feed_ingest(spark, args.landing, args.target, args.dictionary, args.quarantine,
                           topic=args.topic, kafka=kafka)
        return
    if args.command == "publish":
        ingest.scoring_feed_publish(spark, args.landing, args.dictionary, args.from_date, args.to_date,
                                    args.target, topic=args.topic, n=args.n, kafka=kafka)
        return
    if args.command == "train":
        training.train_classifiers(spark, args.corpus, args.models, args.run_id, corpus_format=args.corpus_format,
                                   log_path=args.log, overwrite=args.overwrite).show(truncate=False)
        return
    common = dict(max_per_trigger=args.max_per_trigger, trigger=args.trigger, kafka=kafka)
    # With Kafka, --source names the topic to subscribe to.
    if kafka is not None:
        args.topic = args.source
    if args.command == "archive":
        q = archive.stream_archive(spark, args.source, args.archive, args.checkpoint, topic=args.topic, **common)
    elif args.command == "score":
        q = score.stream_score(spark, args.source, args.models, args.output, args.checkpoint,
                               spark.read.parquet(args.sections), topic=args.topic, **common)
    elif args.command == "metrics":
        q = metrics.stream_batch_metrics(spark, args.source, args.models, args.output, args.checkpoint,
                                         topic=args.topic, **common)
    elif args.command == "running":
        q = metrics.stream_running_accuracy(spark, args.source, args.models, args.output, args.checkpoint,
                                            topic=args.topic, **common)
    else:
        q = dedup.stream_dedup_redeliveries(spark, args.source, args.output, args.state, args.checkpoint,
                                            topic=args.topic, expected_partitions=args.expected_partitions, **common)
    run_to_end(q)
    if args.command == "dedup" and args.trigger is None:
        dedup.flush(spark, args.output, args.state)


if __name__ == "__main__":
    main()
