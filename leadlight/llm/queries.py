"""Queries that run each operator on a full corpus table and return metrics and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    isnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from leadlight.llm.decontamination import find_contamination
from leadlight.llm.exact_dedup import find_exact_duplicates
from leadlight.llm.jaccard import find_near_duplicates
from leadlight.llm.language import fit_language_model, identify_languages
from leadlight.llm.packing import pack_pieces
from leadlight.llm.page_diff import extract_main_text
from leadlight.llm.secret_scan import KINDS, RULES, scan_secrets
from leadlight.llm.sharding import assign_shards
from leadlight.llm.substring_dedup import remove_duplicate_substrings
from leadlight.llm.tables import read_corpus
from leadlight.llm.tokens import tokenize_and_split
from leadlight.llm.warc import log_gaps, read_archives, resolve_revisits, write_archives
from leadlight.sources.storage import checkpointed, new_temp_path


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to `archives`, read them back, and summarize each page's WARC record.

    Unreadable byte ranges are logged in `gaps`.
    """
    out_dir = out_dir or new_temp_path(spark, "archived_pages")
    write_archives(read_corpus(spark, data_dir, "pages"), f"{out_dir}/archives")
    fields = col("fields")
    summary_cols = {
        "page_id": fields["warc-page-id"].try_cast("long"),
        "record_id": fields["warc-record-id"],
        "refers_to": fields["warc-refers-to"],
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    entries = checkpointed(
        read_archives(spark, f"{out_dir}/archives")
        .withColumns(summary_cols)
        .drop("fields", "payload")
    )
    log_gaps(entries, f"{out_dir}/gaps")
    payload_cols = ["payload_bytes", "payload_digest"]
    return resolve_revisits(
        entries.filter(isnull("reason")), "page_id", *payload_cols
    ).select(
        "page_id",
        *(coalesce(f"original.{name}", name).alias(name) for name in payload_cols),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    duplicates = find_exact_duplicates(read_corpus(spark, data_dir, "documents"))
    return duplicates.select(
        "document.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards with equal row counts, stratified by source.

    `size` is a document's serialized size: its UTF-8 bytes plus 16 bytes of framing.
    """
    content = coalesce("text", lit("")).cast("binary")
    summaries = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(content).cast("long") + 16).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(summaries).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's placement."""
    return build_packing_manifest(read_corpus(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the placement of every piece of `docs`, with its tokens replaced by a checksum."""
    pieces = tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(pieces)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing template boilerplate."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles)."""
    clusters = find_near_duplicates(read_corpus(spark, data_dir, "documents"))
    return clusters.select("document.doc_id", "n_shingles", "component_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's plaintext secret spans, and list them with the encoded ones.

    A span covers the full match, so for an assignment it starts at the variable name.
    """
    plaintext = F.filter("findings", lambda finding: size(finding.encodings) == 0)

    def count_findings(kind: str) -> Column:
        return size(F.filter(plaintext, lambda finding: finding.kind == kind)).cast(
            "long"
        )

    def to_span(finding: Column) -> Column:
        rank = array_position(lit(KINDS), finding.kind).alias("rank")
        start = finding.match_start.alias("start")
        end = finding.end.alias("end")
        return struct(start, rank, end, finding.kind.alias("kind"))

    def format_spans(findings: Column | str) -> Column:
        ordered = sort_array(transform(findings, to_span))
        spans = transform(
            ordered, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    return scan_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% of documents from training."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out("doc_id")))
    return identify_languages(docs, model).select(
        "document.doc_id",
        is_held_out("document.doc_id").alias("held_out"),
        "lang_pred",
        "score",
    )


def is_held_out(id_col: str) -> Column:
    """Return whether a document is in the 25% holdout set. Null ids are never held out."""
    return (crc32(col(id_col).cast("string").cast("binary")) % 4).eqNullSafe(2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size metrics and a digest for each document after substring deduplication."""
    return remove_duplicate_substrings(
        read_corpus(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item with up to 20% of its words edited."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    leaks = find_contamination(docs, benchmark)
    return leaks.select("document.doc_id", "item_id", "item_words", "edits", "end_word")
