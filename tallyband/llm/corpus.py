"""Load tables from a corpus directory, each stored as `<name>.parquet`. Tables may have additional columns.

documents      doc_id, text, lang, source
labels         doc_id, toxic
benchmark      item_id, text
conversations  conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from tallyband.sources.catalog import table_path


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table, repartitioning across all cores if the scan would leave at least half of them idle."""
    docs = load_corpus_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(num_cores)
        if 2 * docs.rdd.getNumPartitions() <= num_cores
        else docs
    )
