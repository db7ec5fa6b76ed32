"""Streaming applications: start one of the incremental jobs over a source folder.

``--trigger once`` processes what has arrived and stops (for scheduled runs);
``--trigger every`` keeps running with a micro-batch every ``--interval``. Restarting
with the same ``--checkpoint`` resumes after the last committed batch.

``export-upsert`` and ``word-counts`` write a log of changes: read it with
``quarry.streaming.changes.read_changes``, and run ``--compact`` now and then to keep reads fast.
``record-messages`` appends to a Parquet table. The others replace a small table; read it with
``quarry.sources.published.read_published``.
"""

from __future__ import annotations

import argparse

from quarry.jobs.common import session
from quarry.streaming import jobs
from quarry.streaming.changes import compact
from quarry.streaming.common import run_until_done

STREAMS = ("export-summary", "export-upsert", "stock-coverage", "word-counts", "draw-hourly", "record-messages")
# The key of each stream's log of changes.
CHANGE_KEYS = {"export-upsert": "id", "word-counts": "word"}


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("stream", choices=STREAMS)
    p.add_argument("--source", help="folder where input Parquet files arrive")
    p.add_argument("--output", required=True, help="published table location")
    p.add_argument("--checkpoint", help="checkpoint folder on shared storage")
    p.add_argument("--compact", action="store_true", help="compact the stream's log of changes instead of running it")
    p.add_argument("--product", help="catalogue Parquet table (stock-coverage only)")
    p.add_argument("--files-per-batch", type=int, default=None)
    p.add_argument("--trigger", choices=("once", "every"), default="once")
    p.add_argument("--interval", default="1 minute")
    args = p.parse_args(argv)
    spark = session(f"stream-{args.stream}")
    if args.compact:
        if args.stream not in CHANGE_KEYS:
            p.error(f"{args.stream} keeps no log of changes")
        compact(spark, args.output, CHANGE_KEYS[args.stream])
        return
    if not args.source or not args.checkpoint:
        p.error("--source and --checkpoint are required to run a stream")
    trigger = {"availableNow": True} if args.trigger == "once" else {"processingTime": args.interval}
    common = dict(files_per_batch=args.files_per_batch, trigger=trigger)
    if args.stream == "export-summary":
        query = jobs.export_price_summary(spark, args.source, args.output, args.checkpoint, **common)
    elif args.stream == "export-upsert":
        query = jobs.export_upsert(spark, args.source, args.output, args.checkpoint, **common)
    elif args.stream == "stock-coverage":
        if not args.product:
            p.error("--product is required for stock-coverage")
        product = spark.read.parquet(args.product)
        query = jobs.stock_coverage(spark, product, args.source, args.output, args.checkpoint, **common)
    elif args.stream == "word-counts":
        query = jobs.word_counts(spark, args.source, args.output, args.checkpoint, **common)
    elif args.stream == "draw-hourly":
        query = jobs.draw_hourly(spark, args.source, args.output, args.checkpoint, **common)
    else:
        query = jobs.record_messages(spark, args.source, args.output, args.checkpoint, **common)
    run_until_done(query)


if __name__ == "__main__":
    main()
