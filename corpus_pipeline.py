"""Build training shards from a raw corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus folder, and processes the full output of the
previous stage. All but the last preserve their input columns, regardless of name. Empty input produces empty output.

Run it with `spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER`.
"""

import argparse
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyband.llm.corpus import load_corpus_table, load_documents
from tallyband.llm.decontamination import drop_contaminated
from tallyband.llm.frames import apply_preserving_columns
from tallyband.llm.mixing import mix_sources
from tallyband.llm.quality import drop_low_quality
from tallyband.llm.sharding import NUM_SHARDS, assign_shards, repartition_by_shard
from tallyband.llm.simhash import drop_near_duplicates
from tallyband.llm.vocabularies import fertility_vocabularies
from tallyband.session import build_session
from tallyband.storage import Location, IterationStager, staging_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows are treated alike."""
    return drop_low_quality(docs, fertility_vocabularies())


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact or near duplicates.

    Null ids sort last, and all texts without words form a single cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the corpus folder's benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def mix_corpus(
    spark: SparkSession, docs: DataFrame, sf_dir: str, **targets: Any
) -> DataFrame:
    """Sample a shuffled mix, passing `targets` to `mix_sources`. Duplicate rows each get the same number of copies.

    Defaults to one epoch, with each source (including null) weighted by the square root of its size.
    """
    return apply_preserving_columns(
        docs, ["doc_id", "source", "text"], partial(mix_sources, **targets)
    )


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Add `slot` and `shard` columns and repartition by shard, with each shard's rows in shuffled order.

    Copies of a document go to the same shard, and rows with a null id are assigned by their text. Existing `slot` and
    `shard` columns are overwritten.
    """
    return repartition_by_shard(assign_shards(docs, shards))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate_documents),
    ("source_mixing", mix_corpus),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, **options: Mapping[str, Any]) -> DataFrame:
    """Run all stages on the `documents` table. `options` maps a stage name to its keyword arguments.

    Each intermediate result is staged as Parquet in the shared folder, after which previously staged data is deleted.
    """
    if unknown_stages := options.keys() - dict(STAGES).keys():
        raise ValueError(f"There is no stage {', '.join(sorted(unknown_stages))}")
    *upstream_stages, final_stage = (
        partial(stage, **options.get(name, {})) for name, stage in STAGES
    )
    docs = load_documents(spark, sf_dir)
    stager = IterationStager(spark)
    for stage in upstream_stages:
        with staging_scope():
            docs = stager.stage(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--weight",
        nargs=2,
        action="append",
        metavar=("SOURCE", "WEIGHT"),
        help="a source's target weight; once any is given, sources without one are left out",
    )
    parser.add_argument(
        "--epochs",
        type=float,
        default=1.0,
        help="the size of the mix, in sizes of the clean corpus",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=0,
        help="another seed draws another mix in another order",
    )
    parser.add_argument(
        "--shards", type=int, default=NUM_SHARDS, help="the number of shards"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    weights = args.weight and {source: float(weight) for source, weight in args.weight}
    targets = {"weights": weights, "epochs": args.epochs, "seed": args.seed}
    sharded_df = run(
        spark, args.corpus, source_mixing=targets, sharding={"shards": args.shards}
    )
    sharded_df.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
