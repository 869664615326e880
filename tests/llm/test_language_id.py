"""Language identification on labelled documents it has not seen."""

from __future__ import annotations

from rowsmith.llm import language_id
from rowsmith.sources.tables import read_table


def test_accuracy_on_held_out_documents(spark, medium):
    found = language_id.language_id_job(spark, medium).join(read_table(spark, medium, "documents"), "doc_id")
    rows = [r for r in found.collect() if r.held_out and r.lang]
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_and_clashing_columns(documents):
    rows = [(i, "the cat and the dog " * 3, "en") for i in range(8)] + [(20 + i, "der hund und die katze", "de") for i in range(8)]
    rows += [(50, None, "en"), (51, "", "en"), (52, "12 + %%", "de"), (53, "UND DIE KATZE", None), (54, "the " * 400_000, None)]
    docs = documents(rows).selectExpr("*", "'x' AS lang_pred", "'y' AS score")
    found = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    assert len(found) == len(rows)
    assert {found[i].lang_pred for i in (50, 51, 52)} == {"und"}
    assert found[53].lang_pred == "de" and found[54].lang_pred == "en"


def test_nothing_to_learn_from(documents):
    assert language_id.identify_languages(documents([])).collect() == []
    assert [r.lang_pred for r in language_id.identify_languages(documents([(1, "text")])).collect()] == ["und"]
