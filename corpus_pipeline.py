"""From raw documents to packed training sequences, in four stages.

Each stage takes a session, the documents that the stage before it kept, and the folder of the
corpus. All but the last return documents with their columns unchanged. Nulls, empty texts and
repeated rows are treated as the operators in ``tallyhouse.llm`` describe.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.packing import pack_with_ids
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import (
    SEQUENCE_TOKENS,
    train_quality_model,
    read_table,
    training_pieces,
)
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.runtime.scratch import create_scratch_folder, scratch_scope
from tallyhouse.session import build_session

# Keep the tokenizer cache small because joins in earlier stages fill the executor heaps.
CACHED_WORDS = 250_000


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the corpus labels. No-op without labels."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table. Empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents into sequences. Empty texts yield only the end token."""
    packed = pack_with_ids(
        training_pieces(docs, cached_words=CACHED_WORDS), SEQUENCE_TOKENS
    )
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing each result as Parquet in scratch space.

    A stage's intermediate tables are released as soon as its result is written.
    """
    results_dir = create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        with scratch_scope():
            apply_stage(spark, docs, sf_dir).write.parquet((results_dir / name).path)
        docs = spark.read.parquet((results_dir / name).path)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
