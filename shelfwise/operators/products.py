"""One record per product from the lines of all retailers, and a check of the brands they typed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import normalize_key
from shelfwise.functions.missing import folded_empty
from shelfwise.functions.text import collapse_ws, fold_text, strip_ws
from shelfwise.operators.quality import REPORT_COLUMNS


def product_master(lines: DataFrame) -> DataFrame:
    """The value that most lines of a barcode agree on, for each column of the completeness report.

    Spellings that differ only in case, accents or spacing count as one value, shown in its most
    frequent spelling; empty cells have no vote; ties go to the smallest text.  Equal cells are counted
    before anything else, so a barcode that many lines share costs no more than its distinct spellings.
    """
    keyed = lines.withColumn("ean", normalize_key(F.col("ean"))).where(F.col("ean").isNotNull())
    cells = F.array(*[F.struct(F.lit(c).alias("name"), strip_ws(F.col(c).cast("string")).alias("spelling"))
                      for c in REPORT_COLUMNS])
    spellings = (keyed.select("ean", F.explode(cells).alias("cell")).select("ean", "cell.*")
                 .groupBy("ean", "name", "spelling").agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("folded", fold_text(F.col("spelling"))))
    kinds = {kind: [c for c, k in REPORT_COLUMNS.items() if k == kind] for kind in REPORT_COLUMNS.values()}
    votes = F.coalesce(*[F.when(F.col("name").isin(*names), ~folded_empty(F.col("folded"), kind))
                         for kind, names in kinds.items()])
    forms = (spellings.withColumn("votes", votes)
             .groupBy("ean", "name", strip_ws(collapse_ws(F.col("folded"))).alias("form"))
             .agg(F.sum(F.when(F.col("votes"), F.col("n"))).alias("n"),
                  F.min(F.when(F.col("votes"), F.struct(-F.col("n"), "spelling"))).alias("top")))
    best = F.struct(-F.col("n"), F.col("form"), F.col("top.spelling").alias("spelling"))
    chosen = forms.groupBy("ean").agg(*[
        F.min(F.when((F.col("name") == c) & F.col("n").isNotNull(), best)).alias(c) for c in REPORT_COLUMNS])
    counts = keyed.groupBy("ean").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("source_file").alias("files"))
    return counts.join(chosen, "ean").select("ean", "lines", "files",
                                             *[F.col(f"{c}.spelling").alias(c) for c in REPORT_COLUMNS])


def brand_audit(lines: DataFrame, records: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per barcode and typed brand, whether the product record and the shop pages name the same brand.

    Null where a source names none.  A brand is ``contradicted`` when a source names another and none
    agrees.  All brands are compared blind to case and accents.
    """
    typed = (lines.select(normalize_key(F.col("ean")).alias("ean"), "brand").where(F.col("ean").isNotNull())
             .groupBy("ean", "brand").agg(F.count(F.lit(1)).alias("lines"))
             .groupBy("ean", fold_text(F.col("brand")).alias("brand")).agg(F.sum("lines").alias("lines"))
             .withColumn("empty", folded_empty(F.col("brand"), "brand")))
    recorded = (records.select("ean", F.explode(F.split("brands", ",")).alias("part"))
                .select("ean", F.nullif(fold_text(F.col("part")), F.lit("")).alias("part"))
                .groupBy("ean").agg(F.collect_set("part").alias("recorded")))
    shown = resolved.select("ean", F.nullif(fold_text(F.col("brand")), F.lit("")).alias("shown"))
    in_record = F.when(F.size("recorded") > 0, F.array_contains("recorded", F.col("brand")))
    agrees = [F.coalesce(F.col(c), F.lit(False)) for c in ("in_record", "on_page")]
    differs = [~F.coalesce(F.col(c), F.lit(True)) for c in ("in_record", "on_page")]
    return (typed.where(~F.col("empty")).join(recorded, "ean", "left").join(shown, "ean", "left")
            .select("ean", "brand", "lines", in_record.alias("in_record"),
                    (F.col("shown") == F.col("brand")).alias("on_page"))
            .withColumn("contradicted", (differs[0] | differs[1]) & ~(agrees[0] | agrees[1])))
