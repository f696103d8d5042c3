"""Test language identification: held-out accuracy and the weighting of text, host and declared-language signals."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit, split

from riskledger.llm import queries
from riskledger.llm.language_id import TextModel, identify_languages, filter_by_language
from riskledger.llm.web_pages import extract_page_fields
from riskledger.small_tables import create_small_dataframe
from riskledger.sources.tables import read_table
from tests.llm.corpora import collect_multiset, documents

ENGLISH = "the quick brown fox jumps"
GERMAN = "das zwerg pferd mag gipfl"
BOTH = "hotel"
SCHEMA = "doc_id long, text string, site string, says string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"{ENGLISH} {BOTH}", "en-GB"),
        (f"{GERMAN} {BOTH}", "DE"),
        ("unlabelled", None),
        ("odd", "language"),
    ]
    return TextModel.fit(
        create_small_dataframe(spark, rows, "text string, lang string")
    )


def languages(spark, model, rows):
    predictions = identify_languages(
        create_small_dataframe(spark, rows, SCHEMA), model, host="site", declared="says"
    )
    return {
        row.doc_id: row.language for row in predictions.where("doc_id > 0").collect()
    }


def test_held_out_accuracy(spark, medium_tables):
    docs = read_table(spark, medium_tables, "documents")
    fitted_model = TextModel.fit(docs.where("doc_id % 2 = 0"))
    predictions = identify_languages(
        docs.where("doc_id % 2 = 1"), fitted_model, host="source", carry=["lang"]
    )
    assert (
        predictions.agg(avg((col("lang") == col("language")).cast("int"))).first()[0]
        > 0.98
    )


@pytest.mark.usefixtures("as_at_scale")
def test_ambiguous_text_falls_back_to_host_then_domain_then_suffix(spark, model):
    prior_rows = [(0, ENGLISH, "a.big.com", None)] * 200 + [
        (0, GERMAN, "a.shop.de", None)
    ] * 60
    prior_rows += [(0, GERMAN, "a.import.com", None)] * 30 + [
        (0, ENGLISH, "en.shop.de", None)
    ] * 20
    hosts = ["new.other.com", "new.other.de", "new.import.com", "en.shop.de", None]
    test_rows = [(doc_id, BOTH, host, None) for doc_id, host in enumerate(hosts, 1)] + [
        (6, ENGLISH, "a.shop.de", None)
    ]
    assert languages(spark, model, prior_rows + test_rows) == {
        1: "en",
        2: "de",
        3: "de",
        4: "en",
        5: "en",
        6: "en",
    }


def test_declared_language_only_decides_ambiguous_text(spark, model):
    prior_rows = [(0, ENGLISH, None, "en")] * 20 + [(0, GERMAN, None, "de")] * 20
    test_rows = [
        (1, BOTH, None, "de-AT"),
        (2, BOTH, None, "EN"),
        (3, GERMAN, None, "en"),
        (4, ENGLISH, None, "xx"),
    ]
    assert languages(spark, model, prior_rows + test_rows) == {
        1: "de",
        2: "en",
        3: "de",
        4: "en",
    }


def test_tie_resolves_to_first_language(spark, model):
    assert model.languages == ("de", "en", "und")
    assert languages(spark, model, [(1, BOTH, None, None)]) == {1: "de"}


def test_edge_case_rows(spark, model):
    identifiable = [
        (1, ENGLISH),
        (1, ENGLISH),
        (None, GERMAN),
        (2, f"{ENGLISH} " * 100_000),
        (3, BOTH),
    ]
    undetermined = [
        (1, None),
        (None, ""),
        (4, "12 + 34"),
        (5, "съешь ещё этих мягких булок"),
    ]
    docs = documents(spark, identifiable + undetermined)
    predictions = identify_languages(docs, model, carry=["doc_id", "text"])
    assert collect_multiset(
        predictions.where("language = 'und'"), "doc_id", "text"
    ) == Counter(undetermined)
    filtered = filter_by_language(docs, model, host="host")
    assert filtered.columns == docs.columns
    assert collect_multiset(filtered, "doc_id", "text") == Counter(identifiable)
    assert collect_multiset(
        filter_by_language(docs, model, wanted=["de"]), "text"
    ) == Counter([(GERMAN,)])


def test_empty_table_and_model_without_labels(spark, model):
    assert identify_languages(documents(spark, []), model, host="host").collect() == []
    docs = documents(spark, [(1, ENGLISH)]).withColumn("lang", lit(None).cast("string"))
    empty_model = TextModel.fit(docs)
    assert (
        identify_languages(docs, empty_model, declared="lang").first().language == "und"
    )
    assert filter_by_language(docs, empty_model).count() == 1


def test_extracts_host_declared_language_and_text_from_pages(spark):
    html = "<HTML xml:lang='pt-BR'><script>a<b</script><nav>menu</nav><!-- <p>no -->Olá&nbsp;<b>mundo</b><style>p{"
    meta = '<meta http-equiv="Content-Language" content="fr">1 < 2'
    rows = [
        ("https://me@Blog.Example.BR.:80/x", html),
        ("example.org?a", meta),
        (None, None),
    ]
    actual = extract_page_fields(
        create_small_dataframe(spark, rows, "url string, html string")
    ).collect()
    assert [
        (row.host, row.declared, row.text and row.text.split()) for row in actual
    ] == [
        ("blog.example.br", "pt-BR", ["Olá", "mundo"]),
        ("example.org", "fr", ["1", "<", "2"]),
        (None, None, None),
    ]


def test_report_covers_documents_and_pages(spark, medium_tables):
    report = queries.identified_languages(spark, medium_tables).collect()
    doc_labels = dict(
        read_table(spark, medium_tables, "documents").select("doc_id", "lang").collect()
    )
    page_labels = dict(
        read_table(spark, medium_tables, "pages")
        .select("page_id", split("url", "/")[3])
        .collect()
    )
    assert len(report) == len(doc_labels) + len(page_labels)
    is_correct = [
        row.language == (doc_labels.get(row.doc_id) or page_labels[row.page_id])
        for row in report
    ]
    assert sum(is_correct) > 0.98 * len(report)
