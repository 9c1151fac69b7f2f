"""Enrich catalogue lines as new files land in a folder.

Retailers deliver sheets day after day.  Every stage of an enrichment run
except the report is row-local once its lookup tables are fixed: category
names, product records, page brands and trained models do not depend on
which catalogue lines arrive.  So new lines can be enriched incrementally:
each micro-batch of new files is joined to those tables, which are decoded and
stored once when the query starts, and appended to the output table.  The
checkpoint records which files were processed, so a restarted query neither
skips nor repeats a file, and a lost executor only reruns its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import classify as C
from shelfwise.operators.categories import decode_categories
from shelfwise.plans.classify import model_path
from shelfwise.plans.enrich import accepted_lines, enriched_lines, remembered_resolutions
from shelfwise.session import work_path
from shelfwise.sources.responses import product_records
from shelfwise.sources.sink import write_and_read
from shelfwise.sources.tables import SCHEMAS, Tables, table_path

STREAMED_COLUMNS = ["row_id", "source_file", "ean", "designation", "brand", "quantity", "family", "subfamily",
                    "segment", "unit_price", "predicted"]


def start_enrichment(spark: SparkSession, tables_dir: str, incoming_dir: str, out_dir: str, model=None,
                     checkpoint: str | None = None, available_now: bool = True, results_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the incremental run over new catalogue files in ``incoming_dir``.

    Enriched lines are appended to the parquet table at ``out_dir``/catalog, lines of files that
    fail the header check to ``out_dir``/quarantine; one query is returned for each.  ``model`` is a
    trained classifier bundle or None to leave categories unpredicted.  Web values come from the
    lasting results table at ``results_dir`` (default: a new one that starts with the earlier results).

    With ``available_now`` the queries process every file present and stop; otherwise they keep
    watching the folder.  The checkpoint defaults to a fresh folder under the session's checkpoint folder.
    """
    t = Tables(spark, tables_dir)
    reader = spark.readStream.schema(SCHEMAS["catalog_rows"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    accepted, rejected = accepted_lines(t, reader.parquet(incoming_dir))
    records = write_and_read(product_records(t.product_responses), work_path(spark, "product_records", unique=True))
    resolved = remembered_resolutions(t, results_dir or work_path(spark, "resolutions", unique=True))
    enriched = enriched_lines(decode_categories(accepted, t.category_codes), records, model, resolved)
    checkpoint = checkpoint or work_path(spark, "stream_checkpoints", unique=True)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return [lines.writeStream.format("parquet").outputMode("append").trigger(**trigger)
            .option("checkpointLocation", f"{checkpoint}/{name}").start(f"{out_dir}/{name}")
            for name, lines in (("catalog", enriched), ("quarantine", rejected))]


def stream_enrich(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Enrich the delivered catalogue as a stream of files; returns the output table.

    Run again with the same ``out_dir`` and ``checkpoint``, it adds only lines of new files.
    """
    out_dir = out_dir or work_path(spark, "stream_enrich", unique=True)
    model = C.load_or_train(model_path(spark, tables_dir), C.training_rows(Tables(spark, tables_dir).labelled_products))
    # The pattern also matches a table that is a single file.
    for query in start_enrichment(spark, tables_dir, table_path(tables_dir, "catalog_rows") + "*", out_dir, model,
                                  checkpoint):
        query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/catalog").select(*STREAMED_COLUMNS)
