"""Tests for the corpus queries on generated data, and end-to-end pipeline tests."""

import html
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import create_df, generate_text
from tests.support import assert_matches_sql, assert_same_rows, to_sorted_tuples
from tillstar.llm import queries, sql
from tillstar.sources.scratch import materialize


def table(data_dir: str, table_name: str):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicate_groups, sql.EXACT_DUPLICATE_GROUPS),
        (queries.archived_pages, sql.ARCHIVED_PAGES),
    ],
    ids=["copies", "archives"],
)
def test_query_matches_reference_sql(spark, shop, query, statement):
    assert_matches_sql(query(spark, shop), statement, shop)


def test_language_accuracy_on_held_out_documents(spark, shop):
    result_pdf = (
        queries.predicted_languages(spark, shop)
        .where("held_out")
        .toPandas()
        .merge(table(shop, "documents"))
    )
    assert (
        len(result_pdf) > 250
        and (result_pdf.lang_pred == result_pdf.lang).mean() > 0.98
    )


def test_quality_recall_per_class_on_held_out_documents(spark, shop):
    result_pdf = (
        queries.quality_scores(spark, shop)
        .where("held_out")
        .toPandas()
        .merge(table(shop, "labels"))
    )
    assert (
        len(result_pdf) > 50
        and (result_pdf.predicted == result_pdf.quality)
        .groupby(result_pdf.quality)
        .mean()
        .min()
        > 0.9
    )


def test_main_text_matches_article_content(spark, shop):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1].replace(
                "<b>", ""
            ),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    result_pdf = (
        queries.page_main_texts(spark, shop).toPandas().merge(table(shop, "pages"))
    )
    assert len(result_pdf) == 250 and result_pdf.text.tolist() == list(
        map(extract_article_text, result_pdf.html)
    )
    assert result_pdf.n_chars.tolist() == list(map(len, result_pdf.text))


def create_corpus_df(spark, texts: list[str | None]):
    rows = [
        (doc_id, text, "south" if doc_id % 2 else "north")
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = [
        generate_text(doc_id, 120, "south" if doc_id % 2 else "north")
        for doc_id in range(20)
    ]
    # The email address is synthetic test data.
    texts += [
        None,
        "1234",
        texts[0].upper(),
        texts[1] + " ma",
        generate_text(99) + " ann@mail.example",
    ]
    docs_df = input_df = create_corpus_df(spark, texts)
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        dropped_ids.append(
            sorted(set(range(len(texts))) - {row.doc_id for row in docs_df.collect()})
        )
        assert docs_df.dtypes == input_df.dtypes
    assert dropped_ids == [[20, 21], [0, 20, 21], [0, 20, 21, 23], [0, 20, 21, 23]]
    assert to_sorted_tuples(docs_df)[-1][1] == generate_text(99) + " [EMAIL]"

    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)), queries.packing_layout(docs_df)
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_corpus_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
