"""Command line: run the feature job or the training job on a folder of tables.

    python -m vigil features --data <folder> --out <folder> [--by-stay] [--format csv]
    python -m vigil train --data <folder>
    python -m vigil stream-bins --source <folder> --table <folder> --checkpoint <folder> [--continuous]
    python -m vigil stream-cases --source <folder> --stays <folder> --table <folder> --checkpoint <folder>

The folder holds one file (or folder of parts) per clinical table, named
``<table>.parquet`` or ``<table>.csv``.  Intermediate tables
go under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json

from vigil.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vigil")
    sub = parser.add_subparsers(dest="command", required=True)
    features = sub.add_parser("features", help="write the labelled hourly feature table")
    features.add_argument("--data", required=True)
    features.add_argument("--out", required=True)
    features.add_argument("--by-stay", action="store_true", help="join statics on subject and stay")
    features.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="input table format")
    train = sub.add_parser("train", help="fit the classifier and report validation loss")
    source = train.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of clinical tables")
    source.add_argument("--table", help="feature table written with --by-stay")
    train.add_argument("--model", help="new folder for the fitted model (with --table)")
    for name, text in (("stream-bins", "keep hourly vital-sign summaries of arriving chart files"),
                       ("stream-cases", "detect case anchors in arriving procedure files")):
        stream = sub.add_parser(name, help=text)
        stream.add_argument("--source", required=True, help="folder where Parquet files land")
        stream.add_argument("--table", required=True, help="output folder")
        stream.add_argument("--checkpoint", required=True, help="streaming checkpoint folder")
        stream.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
        if name == "stream-cases":
            stream.add_argument("--stays", required=True, help="folder holding icustays.parquet")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "features":
        from vigil.plans.feature_table import run_feature_job

        table = run_feature_job(
            spark, args.data, args.out, by_stay=args.by_stay, sort=True, fmt=args.format
        )
        print(json.dumps({"rows": table.count(), "path": args.out}))
    elif args.command == "train":
        from vigil.operators.model import validation_loss
        from vigil.plans.learning import arrest_classifier_training, train_from_table

        if args.table:
            if not args.model:
                parser.error("--table needs --model")
            scored = train_from_table(spark, args.table, args.model)
            print(json.dumps(validation_loss(scored.where("split = 'val'")).first().asDict()))
            return
        print(json.dumps(arrest_classifier_training(spark, args.data).first().asDict()))
    elif args.command == "stream-bins":
        from vigil.streaming.signal_bins import read_signal_bins, start_signal_bins

        query = start_signal_bins(spark, args.source, args.table, args.checkpoint, available_now=not args.continuous)
        query.awaitTermination()
        print(json.dumps({"groups": read_signal_bins(spark, args.table).count(), "path": args.table}))
    else:
        from vigil.sources.tables import read_table
        from vigil.streaming.case_cohort import read_case_cohort, start_case_cohort

        stays = read_table(spark, args.stays, "icustays")
        query = start_case_cohort(spark, args.source, stays, args.table, args.checkpoint, available_now=not args.continuous)
        query.awaitTermination()
        print(json.dumps({"anchors": read_case_cohort(spark, args.table).count(), "path": args.table}))


if __name__ == "__main__":
    main()
