"""From raw documents to training sequences: drop toxic ones and copies, cut repeated passages, pack the rest.

Each stage takes the documents that the stage before it kept; all but the last
return them with the columns of ``documents``.  :func:`run` stores every
stage's result in the shared work folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantally.llm.exact_copies import without_exact_copies
from spantally.llm.long_repeats import without_repeats
from spantally.llm.near_copies import without_near_copies
from spantally.llm.packing import pack
from spantally.llm.rows import documents
from spantally.llm.tokens import tokenizer_path
from spantally.llm.toxicity import fit, toxicity
from spantally.sources.storage import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from ``labels``, does not reject."""
    model = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity(docs, model).where("score < 0.5").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first of each group of equal texts."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without strings of 100 bytes that occur earlier.

    Characters that lose some of their bytes go too.  ``n_chars`` follows the new text, and a null text stays null.
    """
    @F.udf("string", useArrow=True)
    def text(kept: bytes) -> str:
        return kept.decode("utf-8", "ignore")

    changed = F.col("n_removed") > 0
    new = {"text": F.when(changed, text("kept")).otherwise(F.col("row.text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length(new["text"])).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return without_repeats(docs).select([new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A place for each document in sequences of 1024 tokens."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("long repeats", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the places of the packed documents."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
