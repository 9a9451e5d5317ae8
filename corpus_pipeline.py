"""Turn raw documents into training sequences: language filtering, near-dedup, redaction, source mixing and packing.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
exactly the columns of `documents`; other columns are dropped. Empty input yields empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.llm.language_id import (
    UNDETERMINED,
    identify_language,
    train_language_profiles,
)
from hitloom.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from hitloom.llm.packing import pack_documents
from hitloom.llm.pii import redact_pii, train_tagger
from hitloom.llm.queries import END_ID, PACKING_VOCABULARY, SOURCE_WEIGHTS, documents
from hitloom.llm.simhash import drop_near_duplicates
from hitloom.llm.tokenizing import get_vocabulary_path
from hitloom.scratch import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def _prepare_stage_input(docs: DataFrame) -> DataFrame:
    """Select the `documents` columns and set a small Arrow batch size, unless the session already configures one.

    Several copies of each batch are held off-heap, and Spark's default is sized for short rows.
    """
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return docs.select(*COLUMNS)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on the labelled rows and drop rows whose top language scores below `MIN_LANGUAGE_SCORE`.

    Null texts, texts with no letters and texts that no trained profile compresses are dropped, as are all rows
    if none has a label. Retained rows are unchanged, including duplicates, and do not need a label themselves.
    """
    predictions = identify_language(
        _prepare_stage_input(docs), train_language_profiles(docs)
    )
    return predictions.where(
        f"lang_pred != '{UNDETERMINED}' AND score >= {MIN_LANGUAGE_SCORE}"
    ).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each near-duplicate group, ordering null ids last.

    Identical rows count as duplicates, and all texts with no words, including null, form a single group.
    """
    return drop_near_duplicates(
        _prepare_stage_input(docs), shingle_words=3, max_distance=2
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for modified texts. No rows are dropped.

    Rows without PII are unchanged, including nulls.
    """
    redacted = redact_pii(
        _prepare_stage_input(docs).withColumn("before", F.xxhash64("text")),
        train_tagger(docs),
    )
    n_chars = F.when(F.xxhash64("text") == F.col("before"), F.col("n_chars")).otherwise(
        F.length("text")
    )
    return redacted.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows, up to three epochs, so that each source's share of words matches its weight.

    Copies keep their `doc_id`. The null source is assigned its weight last, a null text has no words, and rows
    with the same id and text are sampled the same number of times.
    """
    docs = _prepare_stage_input(docs)
    mixed = mix_sources(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        max_epochs=3,
        identity=("doc_id", "text"),
    )
    return explode_copies(mixed).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the segments with their token ids and a checksum of the ids.

    Every row is packed, and each copy gets its own `row_id`. A null text yields only the end token id.
    """
    segments = pack_documents(
        docs, get_vocabulary_path(PACKING_VOCABULARY), END_ID, sequence_length=4_096
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
