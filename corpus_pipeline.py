"""Turn raw documents into token streams for training, in five stages.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last adds their token ids. ``run`` writes every
stage's result as Parquet under ``spark.checkpoint.dir`` and reads it back, so
a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.llm.byte_pairs import encode_documents, tokenizer_path
from rankscope.llm.jobs import mix_documents
from rankscope.llm.line_dedup import dedup_lines
from rankscope.llm.ngram_join import join_similar_texts
from rankscope.llm.toxicity import fit_toxicity, score_toxicity
from rankscope.sources.staging import stage_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score under 0.5, learnt from the folder's labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs, model).where("score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; one that has nothing else goes."""
    cleaned = dedup_lines(docs).where("lines_removed = 0 or text != ''")
    return cleaned.withColumn("n_chars", F.when(F.col("lines_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 0.8 or more, and one row of each document."""
    return join_similar_texts(docs, merge_rows=True).where("kept").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the target mix of domains, languages and sources; one used in two epochs stands there twice."""
    return mix_documents(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with packed token ids, their number, and whether they decode to the text again."""
    encoded = encode_documents(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select(*docs.columns, "n_tokens", "token_ids", exact.alias("decodes_exactly"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mix", mix),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name)
    return docs
