"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All but
the last preserve the input columns. See the underlying operators for how edge-case rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import byte_bpe, jaccard, language, mixing, repeats
from quotelake.llm.frames import Workspace
from quotelake.llm.queries import MIXTURE_CONFIG, read_corpus


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set `lang` to the predicted language and drop documents whose language can't be identified.

    The model is fitted on the labelled documents, so the result is empty if there are no labels.
    """
    nested_docs = docs.select(F.struct("*").alias("doc"), "text")
    accepted = language.identify_languages(
        nested_docs, language.fit_languages(docs)
    ).filter(language.is_accepted())
    return accepted.select(
        F.col("doc").withField("lang", F.col("lang_pred")).alias("doc")
    ).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and keep the first document in each group of exact or near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans found in earlier documents, drop fully removed documents, and recompute `n_chars`."""
    return repeats.remove_duplicate_spans(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mixture weights, emitting one row each time a document is sampled."""
    nested_docs = docs.select(
        F.struct("*").alias("doc"), "doc_id", "text", "lang", "source"
    )
    return mixing.mix_sources(nested_docs, MIXTURE_CONFIG).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they decode back to the original text."""
    return byte_bpe.encode_texts(docs, decoded=True).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "CAST(size(token_ids) AS long) AS n_tokens",
        "decoded = CAST(coalesce(text, '') AS binary) AS decodes_to_text",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, materializing each stage as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    *intermediate_stages, (final_stage_name, final_stage) = STAGES
    with Workspace(spark, "corpus") as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        return Workspace(spark, final_stage_name).keep(final_stage(spark, docs, sf_dir))
