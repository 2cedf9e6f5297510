"""The corpus jobs over a folder of tables; each function takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenprep.llm.boilerplate import without_shared_lines
from screenprep.llm.chat import format_turns, formatted_digests
from screenprep.llm.decontamination import overlaps
from screenprep.llm.language import fit_language, identify_language
from screenprep.llm.manifest import audited
from screenprep.llm.mixing import mixed
from screenprep.llm.near_duplicates import near_duplicates
from screenprep.llm.quality import fit_quality, quality_scores
from screenprep.llm.samples import not_in_fold, sampled
from screenprep.llm.secrets import secrets
from screenprep.llm.tokens import count_tokens
from screenprep.llm.url_filter import RULES, fit_url_model, judged, matched_rule, parsed
from screenprep.llm.vector_codes import codebook_digest, vector_codes
from screenprep.llm.vectors import similar_vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word runs overlap by 80 % or more."""
    return near_duplicates(_table(spark, root, "documents"), words=4, percent=80)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out of training."""
    docs, seen = _table(spark, root, "documents"), not_in_fold(3, 1)
    labels = _table(spark, root, "labels").where(seen).select("doc_id", F.col("quality").alias("label"))
    scores = quality_scores(docs, fit_quality(docs, labels))
    return scores.select("doc_id", (~seen).alias("held_out"), "score", "predicted")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of training."""
    docs, seen = _table(spark, root, "documents"), not_in_fold(4, 2)
    found = identify_language(docs, fit_language(docs.where(seen)))
    return found.select("doc_id", (~seen).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document under the 50k byte-level vocabulary."""
    return count_tokens(_table(spark, root, "documents"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of equal label with a cosine of 0.98 or more."""
    return similar_vectors(_table(spark, root, "embeddings"))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark text, with some words exchanged at most."""
    return overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return without_shared_lines(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of 150 % of all sizes takes."""
    return mixed(_table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str, most: int = 5000) -> DataFrame:
    """Verdict on every page's address.

    The model learns from at most ``most`` addresses that the rules decide.
    """
    pages = _table(spark, root, "pages")
    known = parsed(pages).withColumn("rule", matched_rule(RULES)).where("rule is not null")
    return judged(pages, fit_url_model(sampled(known.select("page_id", "url", "rule.verdict"), most, "page_id")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of conversations, read back from their formatted text."""
    return formatted_digests(format_turns(turns, looks_back=1))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secrets(_table(spark, root, "documents"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(of(kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    formed = ("assign", "access", "hex")
    return found.select("doc_id", *map(count, formed), F.sha2(listed(of(*formed)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight indexes into codebooks of 16 entries, in hexadecimal."""
    codes, books = vector_codes(_table(spark, root, "embeddings"))
    code = F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    return codes.select("vec_id", code.alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def document_audit(docs: DataFrame, received: DataFrame) -> DataFrame:
    """Whether received documents belong to the dataset, with digests of their proofs."""
    found = audited(docs, received, ["doc_id", "source", "lang", "n_chars", "text"])
    proof = F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256")
    return found.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified")
