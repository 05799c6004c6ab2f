import re
from random import Random

import pytest

from tallywatch.llm import queries
from tallywatch.llm.language import detect_page_languages, train_text_model
from tests.checks import rows
from tests.llm.corpus import (
    prose,
    stored,
    table,
    with_conflicting_columns,
    write_corpus,
)

DOCS = "doc_id long, text string, lang string"
PAGES = "page_id long, url string, html string"
SYLLABLES_BY_LANGUAGE = {
    "de": ["sch", "ung", "keit", "ü"],
    "en": ["th", "ing", "wh", "ly"],
    "fr": ["eau", "é", "que", "oi"],
}


def generate_text(lang: str, num_words: int = 40) -> str:
    return prose(Random(num_words), num_words, SYLLABLES_BY_LANGUAGE[lang])


def html_page(body: str = "", declared: str | None = None) -> str:
    return (
        f"<html{f' lang={declared!r}' if declared else ''}><body>{body}</body></html>"
    )


@pytest.fixture(scope="module")
def model(spark):
    train_docs = [
        (generate_text(lang, num_words), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for num_words in range(50, 70)
    ] + [(None, "en"), ("th", None)]
    return train_text_model(
        with_conflicting_columns(
            table(
                spark, DOCS, [(doc_id, *doc) for doc_id, doc in enumerate(train_docs)]
            )
        )
    )


def predict_languages(
    spark, model, target_pages: list[tuple], context_pages: list[tuple] = ()
) -> list[tuple[str, float]]:
    pages_df = table(
        spark,
        PAGES,
        [
            (page_id, *page)
            for page_id, page in enumerate([*target_pages, *context_pages])
        ],
    )
    predictions = rows(
        detect_page_languages(with_conflicting_columns(pages_df), model),
        "page_id",
        "lang",
        "confidence",
    )
    return [row[1:] for row in predictions[: len(target_pages)]]


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    context_pages = [
        ("https://shop.example.com/", html_page(generate_text("en"), "en"))
    ] * 200
    context_pages += [
        ("https://a.bistro.example/", html_page(generate_text("fr"), "fr"))
    ] * 60
    context_pages += [
        ("https://b.bistro.example/", html_page(generate_text("de")))
    ] * 25
    boilerplate = f"<script>{generate_text('de', 900)}</script><!-- {generate_text('de', 900)} --><nav>{generate_text('de', 900)}</nav>"
    expected = {
        ("https://b.bistro.example/", html_page(generate_text("fr"), "en")): "fr",
        (
            "https://b.bistro.example/",
            html_page(boilerplate + generate_text("fr")),
        ): "fr",
        ("https://new.example.net/", html_page(declared="DE-at")): "de",
        ("HTTP://user@B.Bistro.example.:80/x", html_page()): "de",
        ("https://new.bistro.example/", html_page()): "fr",
        ("https://new.example.at/", html_page()): "de",
        ("https://new.example.net/", html_page(declared="xx")): "en",
        ("not an address", "<<<" * 50_000 + "<script"): "en",
        (None, None): "en",
        ("", generate_text("de", 100) + generate_text("fr", 200_000)): "fr",
    }
    assert [
        lang
        for lang, _ in predict_languages(spark, model, list(expected), context_pages)
    ] == list(expected.values())


def test_declared_language_falls_back_to_meta_tags(spark, model):
    expected = {
        html_page('<meta http-equiv="Content-Language" content="de-AT, en">'): "de",
        html_page("<META content='fr_FR' property='og:locale'/>"): "fr",
        html_page(
            '<meta property="og:locale:alternate" content="de_DE"><meta name="author" content="en">'
        ): None,
        html_page('<meta http-equiv="content-language" content="de">', "en"): "en",
        "<meta " * 50_000 + "content-language " * 50_000: None,
    }
    pages_df = table(
        spark, PAGES, [(page_id, None, html) for page_id, html in enumerate(expected)]
    )
    assert rows(
        detect_page_languages(pages_df, model), "page_id", "declared_lang"
    ) == list(enumerate(expected.values()))


def test_decodes_html_character_references(spark, model):
    text = generate_text("fr", 3)
    numeric_refs, oversized_ref = (
        "".join(f"&#{ord(char)};" for char in text),
        f"&#{'9' * 10_000};",
    )
    variants = [
        text,
        text.replace("é", "&eacute;"),
        numeric_refs,
        f"{text} &nbsp;&amp;&#xD800;&#x110000;{oversized_ref}",
    ]
    predictions = predict_languages(
        spark, model, [(None, html_page(variant)) for variant in variants]
    )
    assert predictions == [("fr", pytest.approx(predictions[0][1]))] * len(variants)


def test_page_is_excluded_from_its_own_host_prior(spark, model):
    weak_signal_html = html_page("ü")
    pages = [("http://one.example.com", weak_signal_html), (None, weak_signal_html)]
    (_, confidence_with_host), (_, confidence_without_host) = predict_languages(
        spark, model, pages
    )
    assert confidence_with_host == pytest.approx(confidence_without_host)
    assert confidence_without_host < 0.999


def test_declaration_shared_by_all_pages_gives_low_confidence(spark, model):
    accurate_pages = [
        (None, html_page(generate_text(lang), lang)) for lang in SYLLABLES_BY_LANGUAGE
    ] * 100
    templated_pages = [
        (None, html_page(generate_text(lang), "en")) for lang in SYLLABLES_BY_LANGUAGE
    ] * 100
    target_pages = [(None, html_page(declared="en"))]
    assert predict_languages(spark, model, target_pages, accurate_pages)[0][1] > 0.95
    assert predict_languages(spark, model, target_pages, templated_pages)[0][1] < 0.4


def test_handles_ties_duplicate_rows_and_empty_tables(spark, model):
    assert (
        predict_languages(spark, model, [(None, "")] * 2)
        == [("de", pytest.approx(1 / 3))] * 2
    )
    assert detect_page_languages(table(spark, PAGES, []), model).count() == 0
    assert predict_languages(
        spark, train_text_model(table(spark, DOCS, [])), [(None, html_page("th"))]
    ) == [(None, None)]


def test_held_out_accuracy_without_language_declarations(
    spark, sample_tables, tmp_path
):
    pages = stored(sample_tables, "pages")
    lang_pattern = re.compile(r' lang="(\w+)"')
    all_html = "".join(page["html"] for page in pages)
    train_docs = [
        tuple(doc.values())
        for doc in stored(sample_tables, "documents")
        if doc["text"][:30] not in all_html
    ]
    undeclared_pages = [
        (page["page_id"], page["url"], lang_pattern.sub("", page["html"]))
        for page in pages
    ]
    corpus_dir = write_corpus(tmp_path, documents=train_docs, pages=undeclared_pages)
    predictions = dict(rows(queries.language_id(spark, corpus_dir), "page_id", "lang"))
    assert sum(
        predictions[page["page_id"]] == lang_pattern.search(page["html"])[1]
        for page in pages
    ) >= 0.97 * len(pages)
