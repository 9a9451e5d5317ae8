"""Predefined queries that apply each corpus operator to a full table. Each takes `(spark, data_dir)`.

They read `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `embeddings`
(vec_id, embedding) and `pages` (page_id, url, html). Large values are returned as digests. The `*_SQL`
constants are equivalent DuckDB queries, used as reference implementations in the tests.
"""

from pyspark.sql import DataFrame, SparkSession

from hitloom.functions.sql import aliased_exprs
from hitloom.llm.archive import write_archive
from hitloom.llm.language_id import identify_language, train_language_profiles
from hitloom.llm.language_model import score_documents
from hitloom.llm.mixing import WORD_COUNT, assign_cyclic_weights, mix_sources
from hitloom.llm.packing import pack_documents
from hitloom.llm.pii import detect_pii, train_tagger
from hitloom.llm.pii_patterns import PATTERN_KINDS
from hitloom.llm.quality import assess_quality
from hitloom.llm.simhash import find_near_duplicate_groups
from hitloom.llm.substring_dedup import remove_repeated_passages
from hitloom.llm.tokenizing import get_vocabulary_path
from hitloom.llm.vector_search import top_k_by_inner_product
from hitloom.scratch import materialize, new_scratch_path
from hitloom.sources.datasets import load

SOURCE_WEIGHTS = (1, 2, 3)
PACKING_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
SCORING_VOCABULARY = "piece_bpe_32k.model"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents. A single-file table may have only one row group, so repartition it to use all cores."""
    docs = load(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        len(docs.inputFiles()) == 1 and 1 < docs.rdd.getNumPartitions() < num_cores
    )
    return docs.repartition(num_cores) if needs_repartition else docs


def held_out(modulus: int) -> str:
    """Return a SQL predicate that holds out one in `modulus` documents. Null ids are never held out."""
    return f"crc32(CAST(doc_id AS STRING)) % {modulus:d} <=> 2"


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that occur in an earlier document, and return word counts and a digest of the rest."""
    deduplicated = remove_repeated_passages(
        load(spark, data_dir, "documents"), window=13
    )
    normalized_text_expr = r"trim(regexp_replace(text, '\\s{2,}|[\\x09-\\x0D]', ' '))"
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text_expr}, 256) AS kept_sha256",
    )


KEPT_WORDS_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (SELECT doc_id, words, unnest(range(1, len(words) + 1)) AS place FROM split),
windows AS (
    SELECT doc_id, place, words[place] AS word,
        CASE WHEN place + 12 <= len(words) THEN array_to_string(words[place:place + 12], ' ') END AS passage
    FROM places),
judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS cut FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labels of three quarters of the documents."""
    profiles = train_language_profiles(
        load(spark, data_dir, "documents").where(f"NOT {held_out(4)}")
    )
    predictions = identify_language(documents(spark, data_dir), profiles)
    return predictions.selectExpr(
        "doc_id", f"{held_out(4)} AS held_out", "lang_pred", "score"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group at Hamming distance <= 2."""
    groups = find_near_duplicate_groups(
        documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether it is kept at the threshold calibrated on the labels."""
    scored = assess_quality(documents(spark, data_dir), load(spark, data_dir, "labels"))
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *stat_columns, "base_failed", "kept", "anomaly")


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the top five other vectors by inner product, with components quantized to 1/256."""
    # floor() maps NaN to 0 and saturates at 64 bits. Large components are already integers, so they skip it.
    quantize_expr = "transform(embedding, x -> IF(abs(x) < 1e15, floor(256 * double(x)), 256 * double(x))) AS embedding"
    vectors = load(spark, data_dir, "embeddings").selectExpr("vec_id", quantize_expr)
    return top_k_by_inner_product(
        vectors.where("vec_id % 50 = 0"), vectors, k=5, whole=True
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.steps, other.steps)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id != other.vec_id WHERE asked.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, look up each URL in the index, and summarize the records read back."""
    pages = load(spark, data_dir, "pages")
    archive = write_archive(
        pages, new_scratch_path(spark, "archive"), min_revisit_bytes=1000
    )
    payload_exprs = aliased_exprs(
        payload_bytes="bigint(length(payload))", payload_digest="sha1(payload)"
    )
    return archive.read(archive.find_urls(pages)).selectExpr(
        "page_id", *payload_exprs, "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END
        AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts, a digest of those matches, and all detected PII spans."""
    detections = detect_pii(
        documents(spark, data_dir), train_tagger(load(spark, data_dir, "documents"))
    )

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    matches_expr = "filter(spans, span -> span.by_pattern)"
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter({matches_expr}, span -> span.kind = '{kind}')))"
        for kind in PATTERN_KINDS
    }
    summary_exprs = aliased_exprs(
        base_sha256=f"sha2({serialize_spans(matches_expr)}, 256)",
        spans=serialize_spans("spans"),
    )
    return detections.selectExpr(
        "doc_id", *aliased_exprs(**count_exprs), *summary_exprs
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized data mixture, capped at three epochs."""
    doc_sizes = materialize(
        documents(spark, data_dir).selectExpr(
            "doc_id", "source", f"{WORD_COUNT} AS size"
        ),
        "sizes",
    )
    mixture = mix_sources(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        size="size",
        budget_share=1.0,
        max_epochs=3,
    )
    return mixture.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return the position of each document chunk."""
    chunks = pack_documents(
        documents(spark, data_dir), get_vocabulary_path(PACKING_VOCABULARY), END_ID
    )
    checksum_expr = "crc32(ids) AS ids_crc32"
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        checksum_expr,
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on six sevenths of the documents."""
    return score_documents(
        documents(spark, data_dir), get_vocabulary_path(SCORING_VOCABULARY), held_out(7)
    )
