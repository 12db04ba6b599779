"""Documents without id, text or source and repeated rows pass through every operator on documents."""

import pytest

from shelfwise.llm import (
    language_model, secret_scan, sentencepiece_bpe, shingle_join, source_mix, substring_dedup, toxicity,
)

LONG = " ".join(f"word{i}" for i in range(60))
ROWS = [(None, LONG, "web"), (None, None, None), (1, LONG, "web"), (1, LONG, "web"), (2, None, None), (3, "", "web"),
        (4, LONG + " and more", None), (5, "x" * 100_000, "web")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (2, 0), (None, 1), (4, None), (99, 0), (1, 1)], "doc_id long, toxic int")


@pytest.mark.parametrize("report", [
    lambda docs, labels, model: language_model.language_report(docs),
    lambda docs, labels, model: secret_scan.secret_report(docs),
    lambda docs, labels, model: sentencepiece_bpe.token_report(docs, model),
    lambda docs, labels, model: shingle_join.similar_documents(docs),
    lambda docs, labels, model: source_mix.mix_sources(docs),
    lambda docs, labels, model: substring_dedup.remove_repeated_passages(docs),
    lambda docs, labels, model: toxicity.toxicity_report(docs, labels),
], ids=["language", "secrets", "tokens", "similar", "mix", "passages", "toxicity"])
def test_every_row_has_a_result(odd, labels, bpe_model, report):
    found = report(odd, labels, bpe_model).collect()
    assert sorted(str(row.doc_id) for row in found) == sorted(str(row[0]) for row in ROWS)


def test_repeated_rows_keep_their_passages(odd):
    removed = {(r.doc_id, r.n_removed) for r in substring_dedup.remove_repeated_passages(odd).collect() if r.n_words > 1}
    assert removed == {(None, 0), (1, 0), (4, 60)}


def test_equal_texts_score_alike(odd):
    scored = language_model.score_texts(odd, odd["doc_id"] == 1).collect()
    assert len({(r.n_tokens, r.n_known, round(r.base_score, 6)) for r in scored if r.doc_id in (None, 1) and r.n_tokens > 1}) == 1
