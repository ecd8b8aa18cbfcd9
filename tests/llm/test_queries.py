from __future__ import annotations

import html
import re
import zlib

import pyarrow.parquet as pq
import pytest

from downdraft.llm import queries
from downdraft.llm.corpus import SCHEMAS
from downdraft.sources.tables import table_path
from tests.comparing import assert_same_rows, run_sql_on


@pytest.fixture(scope="module")
def tables(data_dir):
    return {name: pq.read_table(table_path(data_dir, name)) for name in SCHEMAS}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.decontamination, queries.BENCHMARK_OVERLAP_SQL),
        (queries.quality_rules, queries.REPETITION_COUNTS_SQL),
        (queries.url_verdicts, queries.DIRECT_URL_RULES_SQL),
    ],
    ids=["decontamination", "quality_rules", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, data_dir, tables, query, sql):
    expected = run_sql_on(sql, **tables)
    assert_same_rows(query(spark, data_dir).select(expected.column_names), expected)


def test_shards_are_balanced_and_contain_each_document_once(spark, data_dir, tables):
    shards = queries.sharding(spark, data_dir).toPandas().set_index("doc_id")
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in tables["documents"].to_pylist()
    }
    assert shards["text_crc32"].to_dict() == {
        doc_id: zlib.crc32(text) for doc_id, text in texts.items()
    }
    sizes = shards.groupby("shard")["size"].sum()
    assert (
        sizes.sum() == sum(len(text) + 1 for text in texts.values())
        and len(sizes) == queries.N_SHARDS
    )
    assert (sizes - sizes.mean()).abs().max() <= shards["size"].max()


def test_html_extraction_returns_article_text(spark, data_dir, tables):
    def extract_article(page_html):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in tables["pages"].to_pylist()
    }
    assert (
        dict(
            queries.html_extraction(spark, data_dir).select("page_id", "text").collect()
        )
        == expected
    )
