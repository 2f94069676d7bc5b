"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's full output. All stages except the last preserve their
input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from advancebook.llm.corpus import CorpusFolder
from advancebook.llm.decontamination import drop_contaminated_documents
from advancebook.llm.jaccard import drop_near_duplicates
from advancebook.llm.packing import pack_pieces, estimate_max_pieces
from advancebook.llm.quality_rules import filter_by_quality
from advancebook.llm.secret_scan import redact_secrets
from advancebook.llm.tokenizing import tokenize_and_split
from advancebook.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate; drop null, short, repetitive or boilerplate-heavy texts."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the folder's benchmark; null texts are kept."""
    return drop_contaminated_documents(docs, CorpusFolder(spark, sf_dir).benchmark)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders, keeping all rows and leaving other text unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, checksum and sequence position."""
    pieces = tokenize_and_split(docs).withColumn("ids_crc32", crc32("token_ids"))
    packed = pack_pieces(pieces, expected=estimate_max_pieces(docs))
    return packed.select(*packed.drop("token_ids").columns, "token_ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the folder's documents, materializing each stage's output."""
    docs = CorpusFolder(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
