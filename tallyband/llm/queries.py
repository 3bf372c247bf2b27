"""Queries that run each text operator on the full tables of a corpus folder. Every query takes `(spark, sf_dir)`.

Where output columns can be expressed in SQL, a DuckDB reference query is provided and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from tallyband.llm.corpus import load_corpus_table, load_documents
from tallyband.llm.decontamination import find_contamination
from tallyband.llm.language import fit_dictionaries, identify_languages
from tallyband.llm.mixing import mix_sources
from tallyband.llm.quality import assess_quality
from tallyband.llm.scoring import fit_language_model, score_texts
from tallyband.llm.sharding import NUM_SHARDS, assign_shards, write_shards
from tallyband.llm.simhash import near_duplicate_groups
from tallyband.llm.token_counts import count_tokens
from tallyband.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from tallyband.llm.vocabularies import PIECE_MODEL, Vocabulary, fertility_vocabularies
from tallyband.storage import create_scratch_folder


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the fold held out from training."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one shuffled epoch, with each source weighted by the square root of its size."""
    return mix_sources(load_documents(spark, sf_dir))


WORD_MODEL_SCORES_SQL = r"""
WITH checked AS (
    SELECT doc_id, text, list_reduce(
        flatten([[(ascii(digit) >> place) & 1 FOR place IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
        lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295) AS inverted_crc32
    FROM documents
), tokens AS (
    SELECT doc_id, xor(inverted_crc32, 4294967295) % 7 = 2 AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), chr(10))) AS token
    FROM checked
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen + 1) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's log-likelihood under models trained on six sevenths of the corpus."""
    docs = load_documents(spark, sf_dir)
    held_out = _is_held_out(7, 2)
    scores = score_texts(docs, fit_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out, *scores.columns[1:])


WORD_STATISTICS_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS run FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE place >= 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place - back) AS repeats FROM repeated, range(5) AS steps(back) GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM worded
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word statistics, tokeniser fertility, and whether it passes the quality filter."""
    docs = load_documents(spark, sf_dir).select("doc_id", "lang", "text")
    assessed = assess_quality(docs, fertility_vocabularies(), keep_text=False)
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return assessed.select(
        *leading_cols, *(name for name in assessed.columns if name not in leading_cols)
    )


def document_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(load_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and `rejected` flag, training on three quarters of the corpus."""
    docs = load_documents(spark, sf_dir)
    held_out = _is_held_out(4, 2)
    predictions = identify_languages(docs, fit_dictionaries(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out,
        col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        "rejected",
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = load_documents(spark, sf_dir)
    held_out = _is_held_out(3, 1)
    model = fit_toxicity(
        labelled_sample(
            docs, load_corpus_table(spark, sf_dir, "labels").filter(~held_out)
        )
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", "predicted", "n_windows", "n_flagged"
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation under a public vocabulary."""
    docs = load_documents(spark, sf_dir).select("doc_id", "lang", "source", "text")
    return count_tokens(docs, Vocabulary.load(PIECE_MODEL).piece_scores()).drop("text")


BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), placed AS (
    SELECT doc_id, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
    FROM worded
), runs AS (
    SELECT *,
        list(word) OVER (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS run
    FROM placed
), matches AS (
    SELECT d.doc_id, i.item_id, unnest(range(d.place, d.place + len(i.run))) AS place
    FROM runs AS d JOIN runs AS i ON d.word = i.word AND d.run[:len(i.run)] = i.run
    WHERE d.doc_id IS NOT NULL AND i.item_id IS NOT NULL AND len(i.run) = least(i.size, 10)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id)) AS items
    FROM matches GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: the matched word count, the matched items and the matching spans."""
    contamination = find_contamination(
        load_documents(spark, sf_dir), load_corpus_table(spark, sf_dir, "benchmark")
    )
    n_items = size("item_ids").cast("bigint").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest,
        "contaminated",
        "item_ids",
        "spans",
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as shards to a scratch folder and read them back with their slot and shard assignments."""
    return write_shards(
        assign_shards(load_documents(spark, sf_dir), NUM_SHARDS),
        f"{create_scratch_folder(spark)}/shards",
    )
