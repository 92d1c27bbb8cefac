"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus table directory. All stages except the
last preserve the input columns and keep ``n_chars`` in sync with the text. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.llm.bpe import encode
from tellerline.llm.jaccard_join import drop_near_duplicates
from tellerline.llm.language import UNDETERMINED, fit_language_model, identify_languages
from tellerline.llm.packing import split_into_pieces, pack_pieces
from tellerline.llm.pseudonyms import pseudonymise
from tellerline.llm.queries import get_pseudonym_key, read_table
from tellerline.llm.repeated_spans import remove_repeats
from tellerline.llm.tasks import materialise_wide_rows
from tellerline.sources.scratch import ScratchFolder

# A random guess at both the language family and the language scores 0.25.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the corpus's ``lang`` labels.

    If no document has a ``lang`` label, there is no training data, so only the first two filters apply.
    """
    model = fit_language_model(docs)
    if not model.members:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(_pack_other_columns(docs), model)
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unpack_other_columns(predictions.where(is_known), docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of at least 200 bytes, and drop documents that become blank as a result."""
    df = remove_repeats(_pack_other_columns(docs), min_bytes=200, whole_characters=True)
    is_unchanged = F.size("removed_spans") == 0
    df = df.withColumn(
        "text",
        F.when(is_unchanged, F.col("text")).otherwise(
            F.col("kept_bytes").cast("string")
        ),
    )
    return _update_char_count(
        _unpack_other_columns(df.where(is_unchanged | F.col("text").rlike(r"\S")), docs)
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No documents are dropped, and null text stays null."""
    return _update_char_count(
        _unpack_other_columns(
            pseudonymise(_pack_other_columns(docs), get_pseudonym_key(spark)), docs
        )
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its ``token_ids`` and its position in a packed 2048-token sequence."""
    return pack_pieces(split_into_pieces(encode(docs), capacity=2048), capacity=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_class),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materialising each stage's output as Parquet."""
    scratch = ScratchFolder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_wide_rows(scratch, stage(spark, docs, sf_dir))
    return docs


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so that columns added by an operator cannot overwrite them."""
    return docs.select(
        "text",
        F.struct(*map(_quote_identifier, docs.drop("text").columns)).alias("others"),
    )


def _unpack_other_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select("text", "others.*").select(
        *map(_quote_identifier, docs.columns)
    )


def _update_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
