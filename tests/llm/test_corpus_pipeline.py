"""The corpus pipeline from documents to tokens."""

from __future__ import annotations

import corpus_pipeline
from rowsmith.sources.tables import read_table


def test_stages_keep_clean_documents_and_columns(spark, small):
    docs = read_table(spark, small, "documents")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, small)
        assert after.columns == docs.columns and after.dtypes == docs.dtypes
        if name == "language":
            assert after.count() == docs.where(r"text RLIKE '\\p{L}'").count()
        if name == "near_duplicates":
            kept = after.select("text")
            assert kept.count() == kept.distinct().count() > 150
        before = after


def test_documents_without_labels_stay(spark, documents):
    docs = documents([(1, "Some words"), (2, "12 34 !"), (3, None), (4, "слово"), (None, "no id")])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {"Some words", "слово", "no id"}


def test_repeated_and_missing_doc_ids(spark, documents):
    """Made-up texts: three equal rows, another text of the same id, and two rows without an id."""
    same, other, third, fourth = (" ".join(f"{w}{i}" for i in range(80)) for w in "abcd")
    docs = documents([(1, same, None, "s")] * 3 + [(1, other, None, "s"), (None, third, None, "s"), (None, fourth, None, "s")])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == [same, other, third, fourth]
    mixed = [r.text.split() for r in corpus_pipeline.mix_to_targets(spark, docs, "").collect()]
    # One source of 480 words, of which the mix takes one and a half times as many; each row twice at most.
    assert abs(sum(map(len, mixed)) - 720) <= 64 and len(mixed) <= 12
    assert {words[0][0] for words in mixed} == set("abcd")


def test_run(spark, small):
    rows = corpus_pipeline.run(spark, small).select("ids", "n_tokens", "decodes").collect()
    assert rows and all(r.decodes and r.n_tokens * 4 == len(r.ids) for r in rows)
