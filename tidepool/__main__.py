"""Command line: ``python -m tidepool <job> --archive PATH --out PATH [options]``.

The archive is JSON-lines text (a file, folder or glob; gzip is fine), or a
Parquet table of ``line_id, file_name, raw`` with ``--table``.
"""

from __future__ import annotations

import argparse

from tidepool.operators.geojson import AXIS_ORDERS
from tidepool.plans import jobs
from tidepool.session import build_session
from tidepool.sources.archive import read_archive_text, read_keys, read_query_file


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidepool")
    parser.add_argument(
        "job",
        choices=[
            "ingest", "count-rules", "select-rules", "select-ids", "extract-geo", "search",
            "mention-graph", "normalize", "tokens", "rebuild", "geojson", "purge", "catalog",
        ],
    )
    parser.add_argument("--archive", required=True)
    parser.add_argument("--table", action="store_true", help="the archive is a Parquet line table")
    parser.add_argument("--out", required=True)
    parser.add_argument("--keys", help="tag or id file, one key per line")
    parser.add_argument("--queries", help="query file, one query per line")
    parser.add_argument("--verbatim", action="store_true", help="compare query words exactly as typed")
    parser.add_argument("--axis-order", choices=list(AXIS_ORDERS), default="lat_lon", help="how geotags are written")
    parser.add_argument("--partitions", type=int, help="spread lines over this many partitions before parsing")
    parser.add_argument("--min-degree", type=int, default=0)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session()
    if args.table:
        lines = spark.read.parquet(args.archive)
        if args.partitions:
            lines = lines.repartition(args.partitions)
    else:
        lines = read_archive_text(spark, args.archive, args.partitions)

    if args.job == "ingest":
        print(jobs.ingest_job(lines, args.out))
    elif args.job == "count-rules":
        print(f"activities: {jobs.count_rules_job(lines, args.out)}")
    elif args.job == "select-rules":
        print(f"activities: {jobs.select_rules_job(lines, read_keys(spark, args.keys), args.out)}")
    elif args.job == "select-ids":
        print(f"activities: {jobs.select_ids_job(lines, read_keys(spark, args.keys), args.out)}")
    elif args.job == "extract-geo":
        jobs.extract_geo_job(lines, args.out)
    elif args.job == "search":
        queries = read_query_file(spark, args.queries)
        for line_no, query in jobs.search_job(spark, lines, queries, args.out, not args.verbatim).toLocalIterator():
            print(f"rejected query line {line_no}: {query!r}")
    elif args.job == "mention-graph":
        jobs.mention_graph_job(lines, args.out, args.min_degree)
    elif args.job == "normalize":
        jobs.normalize_statuses_job(lines, args.out)
    elif args.job == "tokens":
        jobs.token_table_job(lines, args.out)
    elif args.job == "rebuild":
        jobs.rebuild_archive_job(lines, args.out)
    elif args.job == "purge":
        jobs.purge_archive_job(lines, read_keys(spark, args.keys), args.out)
    elif args.job == "catalog":
        jobs.post_catalog_job(lines, args.out)
    elif args.job == "geojson":
        jobs.geojson_job(lines, args.out, args.axis_order)


if __name__ == "__main__":
    main()
