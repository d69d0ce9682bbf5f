"""Command line: ``python -m sessionlens <command> ...`` (or through spark-submit)."""

from __future__ import annotations

import argparse
import importlib

from sessionlens.session import build_session


def _client_factory(spec: str):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sessionlens", description=__doc__)
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("features", help="build the session feature table from attempt files")
    p.add_argument("--attempts", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--stored-query", action="store_true", help="run the stored SQL query instead of the DataFrame plan")

    p = sub.add_parser("report", help="run one report over a folder of tables and write it")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("compare", help="write the difference report of two feature tables")
    p.add_argument("--expected", required=True)
    p.add_argument("--actual", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("checks", help="write feature rows that break the table's laws")
    p.add_argument("--features", required=True)
    p.add_argument("--quarantine", required=True)

    p = sub.add_parser("ingest", help="type raw attempt files into the attempt table")
    p.add_argument("--raw", required=True)
    p.add_argument("--format", default="parquet")
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", required=True)

    p = sub.add_parser("messages", help="answer message requests with a chat client")
    p.add_argument("--tables", required=True)
    p.add_argument("--client", required=True, help="module:factory returning a client with complete()")
    p.add_argument("--store", required=True, help="shared folder keeping the call results")
    p.add_argument("--out", required=True)
    p.add_argument("--encoding", default=None, help="tiktoken encoding name or rank-file path")
    p.add_argument("--max-in-flight", type=int, default=4)
    p.add_argument("--max-tasks", type=int, default=32)

    args = parser.parse_args(argv)
    spark = build_session(master=args.master)

    if args.command == "features":
        from sessionlens.plans.feature_job import run_feature_build

        run_feature_build(spark, args.attempts, args.out, stored_query=args.stored_query)
    elif args.command == "report":
        from sessionlens.plans import from_tables

        getattr(from_tables, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.command == "compare":
        from sessionlens.operators.compare import compare_job

        compare_job(spark.read.parquet(args.expected), spark.read.parquet(args.actual), args.out)
    elif args.command == "checks":
        from sessionlens.operators.quality import feature_checks_job

        feature_checks_job(spark.read.parquet(args.features), args.quarantine)
    elif args.command == "ingest":
        from sessionlens.sources.ingest import ingest_job

        ingest_job(spark, args.raw, args.table, args.quarantine, args.format)
    elif args.command == "messages":
        from sessionlens.functions.tokens import default_encoding_spec
        from sessionlens.plans.messaging import generate_messages
        from sessionlens.sources.tables import read_features, read_table

        root = args.tables
        generate_messages(
            spark,
            read_table(spark, root, "message_requests"),
            read_features(spark, root, "features_expected"),
            read_table(spark, root, "prompt_templates"),
            read_table(spark, root, "chat_prices"),
            _client_factory(args.client),
            args.store,
            args.encoding or default_encoding_spec(),
            max_in_flight=args.max_in_flight,
            max_tasks=args.max_tasks,
            output_path=args.out,
        )


if __name__ == "__main__":
    main()
