"""The subpackage's operators applied to a folder of tables, one job per operator.

Each job takes a session and a folder that holds ``documents``, ``labels`` and
``embeddings`` as Parquet, and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.llm.byte_pairs import encode_documents, tokenizer_path
from rankscope.llm.embedding_dedup import link_embeddings
from rankscope.llm.hidden_markov import score_texts
from rankscope.llm.language_id import identify_languages
from rankscope.llm.line_dedup import dedup_lines
from rankscope.llm.mixing import mix_sources
from rankscope.llm.neighbours import nearest_vectors
from rankscope.llm.ngram_join import join_similar_texts
from rankscope.llm.sampling import share_of
from rankscope.llm.sentence_pieces import encode_with_pieces
from rankscope.llm.token_counts import count_tokens
from rankscope.llm.toxicity import fit_toxicity, score_toxicity

# Weights among siblings in the tree of domain, language and source. Nodes that are not listed weigh 1.
MIX_WEIGHTS = {
    ("web",): 2.0,
    ("curated",): 1.0,
    ("web", "en"): 3.0,
    ("curated", "en"): 2.0,
}


def domain_of(source: Column) -> Column:
    """Sources with an even number are crawled from the web, the others are curated."""
    number = F.regexp_extract(source, r"(\d)$", 1)
    return F.when(number.isin("0", "2", "4", "6", "8"), "web").otherwise("curated")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def dedup_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the three-line passages that stand earlier in the corpus."""
    return dedup_lines(_table(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of token ids, and digests of the packed ids and of the bytes they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def sentence_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of sentencepiece ids, and digests of the packed ids and of the text they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_with_pieces(docs, tokenizer_path("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = share_of(F.col("doc_id"), 5) == 0
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("toxic_spans").alias("n_spans"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path("byte_bpe_50k.json")).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = share_of(F.col("doc_id"), 3) == 1
    return identify_languages(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document beside its word-frequency score; a fifth of the ids is held out."""
    held_out = share_of(F.col("doc_id"), 5) == 1
    docs = _table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, "not held_out")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document, by five-word shingles with a Jaccard similarity of 0.8 or more."""
    return join_similar_texts(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Component and number of links of every embedding, by a cosine of 0.95 or more."""
    return link_embeddings(_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all of them."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents in the target mix of domains, languages and sources, in up to two epochs."""
    levels = {"domain": domain_of(F.col("source")), "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, levels, MIX_WEIGHTS)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document chosen for the target mix, once per epoch in which it is used."""
    return mix_documents(_table(spark, folder, "documents"))
