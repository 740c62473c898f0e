"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import byte_bpe, language_id, packing, token_files, toxic_spans
from stationlake.llm.digest_index import DigestIndex, deduplicate
from stationlake.llm.fuzzy_lines import drop_repeated_lines
from stationlake.llm.hilbert_shards import category, hilbert_shards, log_scale
from stationlake.llm.near_duplicates import near_duplicates
from stationlake.llm.repeated_passages import drop_repeated_passages
from stationlake.llm.storage import read_table
from stationlake.llm.token_ids import vocabulary
from stationlake.llm.whitening import whitened
from stationlake.session import work_folder

SHARDS = 40


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, and list what reading them
    back gives: each document's place, length and checksum."""
    path = work_folder(spark, "llm/token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary(), end_id=2)
    rows = token_files.read_token_files(spark.read.schema(token_files.PAGES).parquet(path))
    return rows.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    rows = packing.token_pieces(read_table(spark, data_dir, "documents"), vocabulary(), end_id=1)
    rows = rows.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(rows).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw a quarter of the
    labels, so that its accuracy can be measured on them."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = toxic_spans.fit_documents(documents, labels.where(~held_out))
    scored = toxic_spans.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxic_spans.THRESHOLD).cast("int").alias("predicted"), "spans")


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token ids of every document and the text they decode to."""
    rows = byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), byte_bpe.read_ranks())
    counted = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return rows.select("doc_id", counted, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that repeat anywhere."""
    rows = drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without lines that repeat, nearly or exactly, elsewhere."""
    rows = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed"), "removed_lines", "text")


def metadata_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of equal row counts, each close in source, language and size."""
    documents = read_table(spark, data_dir, "documents")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long") + 16
    rows = documents.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "source", "lang")
    placed = hilbert_shards(rows, [category(F.col("source")), category(F.col("lang")), log_scale(F.col("size"))], SHARDS)
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown, "curve_index")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents into a new digest index, and say which stay."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return deduplicate(read_table(spark, data_dir, "documents"), DigestIndex(spark, work_folder(spark, "llm/digest-index"), buckets))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by a model that never saw a third of them,
    so that its accuracy can be measured on those."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = language_id.fit_languages(documents.where(~held_out))
    found = language_id.identify_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "trusted")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading components of every embedding, each with unit variance."""
    return whitened(read_table(spark, data_dir, "embeddings"))
