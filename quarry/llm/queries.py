"""The operators applied to the tables of a data folder, one function for each job."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (chat_templates, clusters, decontamination, html_content, labelled, licenses, manifest,
                        near_duplicates, packing, quality, repeated_passages, toxicity, url_rules, vector_search)
from quarry.llm.url_rules import Rule
from quarry.session import materialize
from quarry.sources.tables import read_table

#: Which sites and sections a crawl keeps, then words that mark spam sites anywhere in a URL.
URL_RULES = [
    Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/en/1", "block"),
    Rule("com/fr/", "allow"), Rule("com/de/", "block"),
    Rule("spam", "block", word=True), Rule("pills", "block", word=True),
    Rule("casino", "block", word=True), Rule("porn", "block", word=True),
]


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay all documents out in training sequences of 8,192 bytes, near duplicates in different ones."""
    documents = read_table(spark, data_dir, "documents")
    groups = near_duplicates.near_duplicate_groups(documents).groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
    # Texts without words are in no group, so their exact copies are told by a hash.
    wordless = F.when(~F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"), F.xxhash64("text"))
    sizes = documents.select("doc_id", "source", F.octet_length("text").alias("size"), wordless.alias("wordless"))
    placed = materialize(sizes.join(groups, "doc_id", "left"))
    return packing.pack_documents(placed, length=F.col("size"), cluster=F.coalesce("wordless", "group_id"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return vector_search.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = read_table(spark, data_dir, "pages")
    texts = html_content.extract_main_text(pages, html_content.train_extractor(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels outside the held-out fifth."""
    documents = read_table(spark, data_dir, "documents")
    sample = labelled.training_sample(documents, read_table(spark, data_dir, "labels"), "toxic")
    scores = toxicity.score_toxicity(documents, toxicity.learn_lexicon(sample))
    return scores.select("doc_id", labelled.held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and give digests of the turns and of what is learnt."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop = chat_templates.Escapes(chat_templates.CONTROLS).drop
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["learnt"].to_pylist()):
                read = chat_templates.read_turns(text)
                learnt = "".join(drop(text[s["start"]:s["end"]]) for s in spans)
                rows.append((len(read), sha("".join(f"{role}\n{said}\n" for role, said in read)),
                             len(learnt), sha(learnt), len(text)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.record_batch([batch["conv_id"], *map(pa.array, columns, kinds)], names=names)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    formatted = chat_templates.format_conversations(turns)
    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    judged = url_rules.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "word")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that occur in benchmark items, and the items."""
    found = decontamination.find_benchmark_passages(read_table(spark, data_dir, "documents"),
                                                    read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages repeated elsewhere, and a digest of the others."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"), respace=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels outside the held-out fifth."""
    documents = read_table(spark, data_dir, "documents")
    sample = labelled.training_sample(documents, read_table(spark, data_dir, "labels"), "quality")
    scores = quality.score_quality(documents, quality.train_quality(sample))
    return scores.select("doc_id", labelled.held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names, and where."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in the corpus's hash tree, and whether a changed text would be noticed.

    For every second document (by a hash of its id) the check is run on its text without line feeds.
    """
    documents = read_table(spark, data_dir, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0,
                     F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = manifest.leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), changed)
    proofs = manifest.build_manifest(documents.withColumn("found", found), "found")
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return (proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          manifest.fold(F.col("found"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with the spread of each cluster and of all."""
    placed, centroids = clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    placed = materialize(placed)
    spread = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digests = spark.createDataFrame([(i, clusters.centroid_digest(c)) for i, c in enumerate(centroids)],
                                    "cluster int, centroid_sha256 string")
    # One row for each centroid.
    summary = digests.join(spread, "cluster").withColumn("inertia", spread.agg(F.sum("cluster_inertia")).scalar())
    return (placed.join(F.broadcast(summary), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
