"""Run a whole enrichment from the command line.

    spark-submit --py-files shelfwise.zip shelfwise/__main__.py TABLES_DIR OUT_DIR
    python -m shelfwise TABLES_DIR OUT_DIR            # local session

Writes the enriched catalogue to OUT_DIR/catalog, the completeness report to
OUT_DIR/report, lines of files with unusable headers to OUT_DIR/quarantine and,
unless --fresh-web is given, the web results to OUT_DIR/resolutions or to the lasting
table that --results-dir names; then prints the report.  OUT_DIR must
not hold an earlier run.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shelfwise.plans import enrich
from shelfwise.session import RECOMMENDED_CONF, ship_package_code


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise", description="Enrich a retail product catalogue.")
    parser.add_argument("tables_dir", help="folder with one <table>.parquet per input table")
    parser.add_argument("out_dir", help="new folder for the enriched catalogue and the report")
    parser.add_argument("--model-dir", help="saved classifiers to use (trained and saved there if absent)")
    parser.add_argument("--fresh-web", action="store_true",
                        help="resolve every barcode from the stored responses instead of reusing earlier results")
    parser.add_argument("--results-dir", help="lasting table of web results that each run reads and extends")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName("shelfwise")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package_code()
    _, report = enrich.run(spark, args.tables_dir, out_dir=args.out_dir, reuse_prior=not args.fresh_web,
                           model_dir=args.model_dir, results_dir=args.results_dir)
    report.show(truncate=False)


if __name__ == "__main__":
    main()
