"""The corpus pipeline from end to end, on the sample documents and a few made-up ones."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm.packing import tokenizer_file
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def stages(spark):
    """What each stage gives for documents with a user's own ``quality`` and ``Score`` columns."""
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    longest = docs.orderBy(F.length("text").desc(), "doc_id").first().text
    key = "key = AKIA" + "Q7ZP2M4X" * 2  # made up for the test
    more = [(-3, longest), (-2, None), (-1, longest.replace(". ", f". {key} ", 1)), (-4, "")]
    docs = docs.unionByName(spark.createDataFrame(more, "doc_id long, text string"), allowMissingColumns=True)
    docs = docs.withColumn("quality", F.col("doc_id") * 2).withColumn("Score", F.lit("own"))
    found = [docs]
    for _, stage in corpus_pipeline.STAGES:
        found.append(stage(spark, found[-1], "").checkpoint())
    return found


def test_stages_keep_columns_and_the_values_of_users(stages):
    docs = stages[0]
    for after in stages[1:-1]:
        assert after.columns == docs.columns
        assert after.filter("quality = doc_id * 2 AND Score = 'own'").count() == after.count() > 0


def test_stages_drop_copies_and_mask_secrets(stages):
    ids = [{r.doc_id for r in found.select("doc_id").collect()} for found in stages]
    assert ids[0] > ids[1] >= ids[2] > ids[3] == ids[4] == ids[5]
    assert not {-2, -4} & ids[1]
    assert -3 in ids[2] and -1 in ids[2]
    assert -3 in ids[3] and -1 not in ids[3]  # nearly the same, so that with the least id stays
    texts = stages[3].agg(F.count_distinct("text"), F.count("*")).first()
    assert texts[0] == texts[1]
    assert stages[4].filter("text RLIKE 'AKIA[A-Z0-9]{16}'").count() == 0
    assert stages[4].filter("n_chars <> length(text)").count() == 0


def test_packed_sequences_hold_every_token_once(stages):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_file())
    pieces = {}
    for r in stages[5].collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
    for row in stages[4].select("doc_id", "text").collect():
        at = 0
        for start, length in sorted(pieces[row.doc_id]):
            assert start == at
            at += length
        assert at == len(tokenizer.encode(row.text, add_special_tokens=False).ids) + 1


def test_run_over_an_empty_table(spark, tmp_path):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    docs.filter("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
