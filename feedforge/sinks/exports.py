"""Exports: one JSON document per extract, and one spreadsheet-sized file per block.

A JSON document is assembled per extract with a position-sorted ``collect_list``; the
size of one document is bounded by what one extract may hold (its pages are capped),
never by the size of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.functions.json import as_array, json_int, member, truthy
from feedforge.operators.envelope import unwrap
from feedforge.operators.weekly import LABEL_COLUMN
from feedforge.plans import feeds as fd
from feedforge.plans.jobs import map_partner


def _in_order(parts: F.Column) -> F.Column:
    """JSON array text of ``(position, text)`` structs."""
    texts = F.transform(F.array_sort(parts), lambda x: x["t"])
    return F.concat(F.lit("["), F.array_join(texts, ","), F.lit("]"))


def extract_documents(relay: fd.Relay) -> DataFrame:
    """``extract_id, feed, document`` for every successful extract of every feed."""
    out = _single_answer_documents(relay)
    named = {family: [f for f, of in relay.families.items() if of == family] for family in ("weekly", "paged")}
    if named["paged"]:
        out = out.unionByName(_paged_documents(relay, named["paged"]))
    if named["weekly"]:
        out = out.unionByName(_weekly_documents(relay, named["weekly"]))
    return out


def _single_answer_documents(relay: fd.Relay) -> DataFrame:
    ok = fd.simple_answers(relay, None).where(F.col("status") == "ok")
    family, data = F.col("family"), F.col("data")
    people = F.coalesce(F.when(truthy(data, F.col("data_type")), as_array(data)), F.array().cast("array<variant>"))
    directory = F.struct(
        F.lit(True).alias("success"),
        F.size(people).alias("count"),
        F.transform(people, lambda v: F.struct(*map_partner(v))).alias("data"),
    )
    document = (
        F.when(family == "directory", F.to_json(directory, {"ignoreNullFields": "false"}))
        .when(family == "strict", F.when(data.isNotNull(), F.to_json(data)))
        .when(family == "wrap", F.concat(F.lit("["), F.coalesce(F.to_json(data), F.lit("null")), F.lit("]")))
        .when(family == "document", F.to_json("doc2"))
        .otherwise(F.to_json(unwrap("nullish")))
    )
    return ok.select("extract_id", "feed", document.alias("document"))


def _paged_documents(relay: fd.Relay, feeds: list[str]) -> DataFrame:
    """Page members go in as they were sent: a text stays text, a null stays null."""
    doc = F.when(F.col("doc_type") == "object", F.col("doc"))
    block = F.to_json(F.struct(member(doc, "chunk").alias("chunk"), member(doc, "count").alias("count"), "data"))
    totals = F.struct(*[json_int(member(doc, name)).alias(name) for name in ("totalRecords", "totalChunks")])
    pages = fd.chain_pages(relay, feeds).select(
        "extract_id", "feed", "stop_page", F.struct(F.col("page").alias("p"), block.alias("t")).alias("block"),
        F.when(F.col("page") == F.col("stop_page"), totals).alias("totals"),
    )
    whole = pages.groupBy("extract_id", "feed", "stop_page").agg(
        F.collect_list("block").alias("blocks"), F.first("totals", ignorenulls=True).alias("totals")
    )
    head = F.to_json(
        F.struct(F.lit(True).alias("success"), "totals.totalRecords", "totals.totalChunks",
                 F.col("stop_page").alias("filesGenerated")),
        {"ignoreNullFields": "false"},
    )
    document = F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(',"files":'), _in_order(F.col("blocks")), F.lit("}"))
    return whole.select("extract_id", "feed", document.alias("document"))


def _weekly_documents(relay: fd.Relay, feeds: list[str]) -> DataFrame:
    weeks = F.map_from_entries(F.collect_list(F.when(F.col("week").isNotNull(), F.struct("week", "amount"))))
    rows = fd.weekly_matrix(relay, feeds).groupBy("extract_id", "category_order", LABEL_COLUMN).agg(weeks.alias("weeks"))
    label = F.regexp_replace(F.to_json(F.struct(LABEL_COLUMN)), r"\}$", "")
    row = F.when(F.size("weeks") == 0, F.concat(label, F.lit("}"))).otherwise(
        F.concat(label, F.lit(","), F.substring(F.to_json("weeks"), 2, 2**31 - 1))
    )
    documents = rows.groupBy("extract_id").agg(
        _in_order(F.collect_list(F.struct(F.col("category_order").alias("p"), row.alias("t")))).alias("document")
    )
    feed_of = relay.requests_for(feeds).select("extract_id", "feed")
    return feed_of.join(documents, "extract_id").select("extract_id", "feed", "document")


def write_documents(documents: DataFrame, path: str) -> None:
    """One JSON file per extract in a folder per feed (``feed=<name>/extract_id=<id>``)."""
    (
        documents.repartition("feed", "extract_id")
        .write.mode("overwrite")
        .partitionBy("feed", "extract_id")
        .text(path)
    )


def write_chunk_files(blocks: DataFrame, path: str) -> None:
    """One file per non-empty block, records one JSON line each, in block order.

    Files land under ``feed=/extract_id=/page=``; a rerun replaces exactly those folders.
    """
    recs = blocks.where(F.col("n_elements") > 0).select(
        "feed", "extract_id", "page",
        F.posexplode(F.try_variant_get(F.col("data_value"), "$", "array<variant>")).alias("pos", "value"),
    )
    (
        recs.repartition("feed", "extract_id", "page")
        .sortWithinPartitions("feed", "extract_id", "page", "pos")
        .select("feed", "extract_id", "page", F.to_json("value").alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed", "extract_id", "page")
        .text(path)
    )


def write_wide_tables(lines: DataFrame, path: str) -> None:
    """One CSV file per extract (``extract_id=<id>``): a header with its weeks, then its categories."""
    quoted = lambda text: F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    joined = lambda first, rest: F.array_join(F.concat(F.array(first), rest), ",")
    header = joined(F.lit(f'"{LABEL_COLUMN}"'), F.transform("weeks", quoted))
    row = joined(quoted(F.col(LABEL_COLUMN)), F.transform("amounts", lambda a: F.coalesce(a.cast("string"), F.lit(""))))
    head = lines.where("category_order = 1").select("extract_id", F.lit(0).alias("place"), header.alias("value"))
    rows = head.unionByName(lines.select("extract_id", F.col("category_order").alias("place"), row.alias("value")))
    ordered = rows.repartition("extract_id").sortWithinPartitions("extract_id", "place").drop("place")
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("extract_id").text(path)
