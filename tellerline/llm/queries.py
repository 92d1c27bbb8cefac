"""Queries that run the operators on a directory of corpus tables, with results that are easy to compare between runs.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet`` (doc_id, quality)
and ``embeddings.parquet`` (vec_id, embedding, label).
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.llm.bit_sliced import build_bit_sliced_index, find_top_inner_products
from tellerline.llm.bpe import ID_BYTES, decode, encode
from tellerline.llm.jaccard_join import cluster_by_jaccard
from tellerline.llm.language import fit_language_model, identify_languages
from tellerline.llm.packing import split_into_pieces, pack_pieces
from tellerline.llm.pivot_index import cluster_by_cosine
from tellerline.llm.pseudonyms import pseudonymise
from tellerline.llm.quality import fit_quality_model, score_quality
from tellerline.llm.repeated_spans import remove_repeats

# Spark redacts properties with "secret" in their name from its logs.
PSEUDONYM_KEY_CONF = "spark.tellerline.llm.pseudonymSecret"

_TRIAL_KEY = "a public key for trial runs"

NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS cells FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.cells, c.cells)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT
        doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the pseudonymisation key from the Spark config. If unset, warn and fall back to a publicly known key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if key is None:
        warnings.warn(
            f"anyone can undo these pseudonyms; set {PSEUDONYM_KEY_CONF} to a key of your own",
            stacklevel=2,
        )
    return (_TRIAL_KEY if key is None else key).encode()


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label at cosine similarity 0.98, returning their links, clusters and keep flags."""
    return cluster_by_cosine(read_table(spark, data_dir, "embeddings"), threshold=0.98)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text with the count and spans of its pseudonyms."""
    pseudonymised = pseudonymise(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymised.select(
        "doc_id", "text", F.size("pseudonyms").alias("n_pseudonyms"), "pseudonyms"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = split_into_pieces(
        encode(read_table(spark, data_dir, "documents")), capacity=2048, separator_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        capacity=2048,
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return decode(encode(read_table(spark, data_dir, "documents"))).selectExpr(
        "doc_id",
        f"length(token_ids) DIV {ID_BYTES} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label (score >= 0.3), holding out 20% from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 200 bytes and return per-document counts and a digest of the remaining bytes."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents, min_bytes=200).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, holding out 25% from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at Jaccard similarity 0.85 on four-word shingles."""
    return cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th vector, quantising vectors in steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_top_inner_products(
        build_bit_sliced_index(vectors, scale=256),
        vectors.where("vec_id % 50 = 0"),
        k=5,
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
