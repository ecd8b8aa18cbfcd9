"""Queries that run each operator on a data directory with standard settings, plus reference SQL for some results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downdraft.llm.corpus import read_table
from downdraft.llm.decontamination import decontaminate
from downdraft.llm.jaccard_join import JaccardJoin
from downdraft.llm.line_chunks import remove_repeated_chunks
from downdraft.llm.main_text import extract_main_text
from downdraft.llm.piece_model import load_piece_model
from downdraft.llm.quality import judge_quality
from downdraft.llm.sharding import assign_shards, text_size
from downdraft.llm.suffix_dedup import remove_repeated_bytes
from downdraft.llm.tokenization import encode_texts
from downdraft.llm.unit_dedup import remove_repeated_units
from downdraft.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, filter_urls
from downdraft.plans.staging import create_small_df

PIECE_MODEL = "piece_bpe_32k.model"
N_SHARDS = 16
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen multi-line chunks from each document, and count the removed chunks and lines."""
    return remove_repeated_chunks(_texts(spark, data_dir))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, benchmark overlap, leaked benchmark items and removed spans."""
    return decontaminate(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        "spans",
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode to the original text."""
    return encode_texts(_texts(spark, data_dir), load_piece_model(PIECE_MODEL)).drop(
        "text"
    )


def page_verdicts(pages: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Apply ``URL_RULES`` to each page and propagate block verdicts to its aliases."""
    verdicts_df = filter_urls(
        pages, create_small_df(pages.sparkSession, URL_RULES, RULES_SCHEMA), redirects
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "alias_class", "blocked_alias"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL and the aliases that pages declare."""
    return page_verdicts(read_table(spark, data_dir, "pages"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and long sentence sequences from each document, reporting offsets and origin."""
    return remove_repeated_units(_texts(spark, data_dir), unit="sentence")


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, ordered by text hash so identical texts stay adjacent."""
    records_df = _texts(spark, data_dir).select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    sharded_df = assign_shards(
        records_df, N_SHARDS, key=F.struct("text_hash", "doc_id"), size=F.col("size")
    )
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality filter."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = judge_quality(_texts(spark, data_dir))
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "passage_chars", "longest_repeat"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page's HTML."""
    return extract_main_text(read_table(spark, data_dir, "pages")).drop("html")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining bytes."""
    return remove_repeated_bytes(_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.array_size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return JaccardJoin(_texts(spark, data_dir)).classes().drop("text")


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT is_item, id, least(len(words), 10) AS width, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + i.width)) AS place
    FROM runs d JOIN runs i ON d.word = i.word AND d.run[1:i.width] = i.run
    WHERE NOT d.is_item AND i.is_item AND len(i.run) = i.width
), leaks AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, leaks.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN leaks USING (id) WHERE NOT is_item
"""

REPETITION_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

DIRECT_URL_RULES_SQL = f"""
WITH parts AS (
    SELECT page_id, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
), rules(domain, prefix, action) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""
