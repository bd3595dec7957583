"""Build training shards from raw documents: toxicity filtering, deduplication, decontamination, mixing and sharding.

Each stage is a function of ``(spark, docs, sf_dir)`` and consumes the previous stage's full output. The data
folder supplies the labels and the benchmark. All stages except the last preserve their input columns; see the
underlying operators for how nulls, empty texts and duplicate rows are handled.
"""

import argparse
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.llm import (
    decontamination,
    jaccard_join,
    mixing,
    queries,
    sharding,
    toxicity,
)
from casecast.llm.tables import load
from casecast.session import build_session
from casecast.sources import files
from casecast.sources.tables import SNAPSHOT, VersionLog

log = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_leaks(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document once per epoch in which the weighted mix samples it, with the words used in that epoch."""
    mixed = mixing.build_mixed_documents(queries.weighted_mix(docs), docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and ``slot`` by source, language and length, balancing shards by byte size."""
    return sharding.assign_shards(
        docs, ["source", "lang", "n_chars"], n_shards=queries.N_SHARDS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data folder's documents, materializing each stage's output in the shared scratch folder."""
    return resume(spark, sf_dir, files.create_scratch_folder(spark, "pipeline"))


def resume(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Run the stages that have no output for this data folder under ``work_dir`` yet, and save their output there.

    Output is committed only once fully written, so an interrupted run can safely be restarted. Changes to the
    tables in the data folder are not detected and require a new ``work_dir``.
    """
    docs = load(spark, sf_dir, "documents")
    label = hashlib.sha256(files.qualify_path(spark, sf_dir).encode()).hexdigest()
    for name, stage in STAGES:
        version_log = VersionLog(spark, f"{work_dir}/{name}")
        if not version_log.include(label):
            with version_log.writing(SNAPSHOT, label) as folder:
                files.write_and_clean_shuffles(stage(spark, docs, sf_dir), folder)
        docs = spark.read.parquet(version_log.find(label))
        log.info("the result of the stage %s lies in %s", name, version_log.location)
    return docs


def main() -> None:
    """Run the pipeline on a data folder and write its shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("shards", help="new folder for the shards")
    parser.add_argument(
        "--work-dir",
        help="lasting folder for the stages' results, from which a stopped run resumes",
    )
    args = parser.parse_args()
    logging.basicConfig()
    log.setLevel(logging.INFO)
    spark = build_session()
    sharded = (
        resume(spark, args.data_dir, args.work_dir)
        if args.work_dir
        else run(spark, args.data_dir)
    )
    sharding.write_shards(sharded, args.shards)


if __name__ == "__main__":
    main()
