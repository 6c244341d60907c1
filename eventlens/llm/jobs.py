"""Jobs over a folder of text tables: ``(spark, root)`` to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.alignment import align_corpus
from eventlens.llm.decontaminate import find_leaks
from eventlens.llm.hilbert import hilbert_shards
from eventlens.llm.jaccard import similar_documents
from eventlens.llm.manifest import folded, leaf_hash, manifest, siblings
from eventlens.llm.neighbours import permutation_search
from eventlens.llm.packing import pack_documents
from eventlens.llm.passages import repeated_passages
from eventlens.llm.secret_tags import KINDS, fit_secret_tagger, redact_secrets, secret_spans
from eventlens.llm.simhash import near_duplicates
from eventlens.llm.storage import settle
from eventlens.llm.toxicity import fit_toxicity, toxicity_score
from eventlens.sources.tables import read_table

SHARDS = 24
# What a document's leaf in the dataset manifest covers.
MANIFEST_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def token_count(text: Column) -> Column:
    """Length of a text in words, the unit in which sequences are packed."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by the permutation index."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return permutation_search(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of each pattern, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(fit_secret_tagger(docs), F.col("text")).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("found", lambda s: s["kind"] != "tagged")
    kinds = F.col("found")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(fixed), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with how closely they follow them."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def shard_plan(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 24 shards of equally many rows, along a curve through language, source and length."""
    placed = hilbert_shards(read_table(spark, root, "documents"), ["lang", "source", "n_chars"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a fifth of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, read_table(spark, root, "labels").filter(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of documents by SimHash: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=3)


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words and more that documents share with others."""
    return repeated_passages(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 8192 words."""
    return pack_documents(read_table(spark, root, "documents").select("doc_id", token_count(F.col("text")).alias("length")))


def lower_ascii(text: Column) -> Column:
    """A text with its letters A to Z in lower case and all others as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def similar_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80% of their 5-word shingles."""
    return similar_documents(read_table(spark, root, "documents"))


def manifest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Merkle manifest of all documents, a tree for each language, checked against lower-cased texts.

    About a third of the documents are checked with their text in lower
    case; those whose text that changes must fail, all others must pass.
    """
    docs = read_table(spark, root, "documents")
    altered = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 3 == 0
    present = leaf_hash(*[lower_ascii(docs[f]) if f == "text" else docs[f] for f in MANIFEST_FIELDS])
    proved = manifest(docs, MANIFEST_FIELDS, "lang", "doc_id", {"present": F.when(altered, present)})
    return (proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("steps")), 256).alias("proof_sha256"),
                          folded(F.coalesce("present", "leaf"), F.col("steps")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer correspond in every document.

    ``tokenizers`` is a folder that the Spark driver can read, by default
    the one that ``TOKENIZER_DIR`` names.
    """
    folder, files = tokenizers or os.environ["TOKENIZER_DIR"], []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    return align_corpus(read_table(spark, root, "documents"), *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without those that the toxicity model rejects; it learns from the labelled ones among them.

    All stay if the labels don't show what sets toxic texts apart.
    """
    model = fit_toxicity(docs, read_table(spark, root, "labels"))
    return docs.filter(toxicity_score(model, docs["text"]) < 0.5) if model.tells_apart else docs


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id. Documents without an id stay."""
    groups = near_duplicates(docs, shingle_words=3, max_bits=3)
    spare = groups.filter("doc_id != component_id").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = settle(find_leaks(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with ``[SECRET]`` in place of every secret and their lengths brought up to date."""
    masked = docs.withColumn("text", redact_secrets(fit_secret_tagger(docs), docs["text"]))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def pack_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(docs.select("doc_id", token_count(docs["text"]).alias("length")))
