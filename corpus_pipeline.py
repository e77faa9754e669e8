"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the raw table directory. All stages except the last
preserve the document columns. Every stage treats null text as empty, treats duplicate rows as separate documents,
passes extra columns through regardless of name, and returns empty output for empty input. Each text, however long, is
processed by a single task, which needs about 30 times the text's size in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houselights.llm import recipe
from houselights.llm.mixing import assign_cyclic_weights
from houselights.llm.packing import Packing
from houselights.scratch import ScratchWorkspace


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including all with null or empty text."""
    return recipe.QUALITY_RULES.filter(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster. This also removes exact duplicate rows."""
    return recipe.JACCARD_JOIN.deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus. Fully duplicated documents are kept with empty text."""
    wrapped = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("doc")
    )
    cleaned = recipe.SUFFIX_ARRAY_DEDUP.clean(wrapped)
    return _refresh_n_chars(
        cleaned.select(
            F.col("doc").withField("text", F.col("text")).alias("doc")
        ).select("doc.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. Each full or partial sample is a row with the original document id."""
    mixture = recipe.BLOCK_MIXER.mix(
        docs, assign_cyclic_weights(docs, recipe.SOURCE_WEIGHTS)
    )
    return _refresh_n_chars(mixture.documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens and return an index that maps each chunk to its sequence and training step."""
    return recipe.TIERED_PACKER.pack(docs).index()


STAGES = [
    ("quality_rules", keep_prose),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def _build_mixed_documents(
    spark: SparkSession, sf_dir: str, workspace: ScratchWorkspace
) -> DataFrame:
    """Run all stages except the last, materializing intermediate results in the shared scratch directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for stage_index, (_, stage) in enumerate(STAGES[:-1]):
        docs = stage(spark, workspace.store(docs) if stage_index else docs, sf_dir)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the packing index of all document chunks."""
    _, last_stage = STAGES[-1]
    with ScratchWorkspace(spark, "pipeline") as workspace:
        return last_stage(
            spark,
            workspace.store(_build_mixed_documents(spark, sf_dir, workspace)),
            sf_dir,
        )


def write_training_data(spark: SparkSession, sf_dir: str, output_dir: str) -> Packing:
    """Run the pipeline and write the training data to a new directory that :meth:`Packing.read` can load.

    ``sequences`` holds the token ids, ``steps`` their order, and ``documents`` the texts that the chunks reference.
    """
    with ScratchWorkspace(spark, "pipeline") as workspace:
        _build_mixed_documents(spark, sf_dir, workspace).write.parquet(
            f"{output_dir}/documents", compression="zstd"
        )
    return recipe.TIERED_PACKER.pack(
        spark.read.parquet(f"{output_dir}/documents"), output_dir
    )
