"""Command line: ``python -m graphloom build|load --input IN --output OUT [options]``.

``build`` runs the bill graph job: reads bill records (JSON Lines with the declared schema, or
Parquet/ORC), writes the staged subject list and node dictionary, the vertex and edge
tables and the 13 audit tables under OUT, replacing a previous run's output.

``load`` takes the raw lines of a feed and an earlier node dictionary, and also sets bad
lines aside, keeps known node ids and loads the graph into a store.
"""

from __future__ import annotations

import argparse
import json

from graphloom.plans import feed_job
from graphloom.plans.job import ALL_STEPS, run_bill_graph_job
from graphloom.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="graphloom")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="run the bill graph job")
    build.add_argument("--input", required=True, help="bill records (folder or file)")
    build.add_argument("--output", required=True, help="output folder, replaced on each run")
    build.add_argument("--format", default="json", help="json (default), parquet or orc")
    build.add_argument("--resolve", choices=("key", "typed"), default="key",
                       help="match edge endpoints by key alone (default) or by key and node type")
    build.add_argument("--dedupe", action="store_true", help="drop parallel edges")
    build.add_argument("--steps", default=",".join(ALL_STEPS), help="comma-separated subset of steps")
    build.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    load = sub.add_parser("load", help="run the whole job from raw lines to a loaded graph")
    load.add_argument("--input", required=True, help="raw bill lines (folder or file)")
    load.add_argument("--format", default="text", help="text (default), or the format of a table of lines")
    load.add_argument("--output", required=True, help="folder for records, rejected lines, dictionary, graph and audit tables")
    load.add_argument("--store", required=True, help="folder of the graph store")
    load.add_argument("--earlier", help="node dictionary of an earlier run")
    load.add_argument("--earlier-format", choices=("output", "tsv"), default="output",
                      help="the earlier run's output folder (default) or tab-separated text")
    load.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    if args.command == "load":
        spark = build_session("graphloom-load", master=args.master)
        feed_job.load_feed(feed_job.read_feed(spark, args.input, args.format),
                           feed_job.read_dictionary(spark, args.earlier, args.earlier_format), args.output, args.store)
        return
    spark = build_session("graphloom-build", master=args.master)
    paths = run_bill_graph_job(spark, args.input, args.output, input_format=args.format,
                               resolve=args.resolve, dedupe=args.dedupe, steps=args.steps.split(","))
    print(json.dumps(paths, indent=2))


if __name__ == "__main__":
    main()
