import pytest
from pyspark import cloudpickle

from halfstar.llm import model_parts
from halfstar.llm.model_parts import LazyModelPart, store_for_tasks
from halfstar.llm.toxicity import fit_toxicity
from halfstar.sources.storage import StorageError
from tests.llm.support import documents, labels, random_sentence
from tests.support import setting


def test_fit_toxicity_does_not_collect_terms_or_index(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    collected = []
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        collected.append(original_to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    monkeypatch.setattr(
        dataframe_cls, "toLocalIterator", lambda *_: pytest.fail("fetched")
    )
    docs = documents(spark, [(i, random_sentence(i, 100)) for i in range(20)])
    model = fit_toxicity(docs, labels(spark, "toxic", [(i, i % 2) for i in range(20)]))
    assert max(map(len, collected)) == 20 < len(model.vocabulary.hashes)
    assert all(
        row.evidence[0].example_id == row.doc_id for row in model.score(docs).collect()
    )


@pytest.mark.parametrize("is_reachable", [True, False])
def test_tasks_load_complete_model_part_in_order(
    spark, tmp_path, monkeypatch, is_reachable
):
    def raise_storage_error(location):
        raise StorageError(location)

    if not is_reachable:
        monkeypatch.setattr(model_parts, "open_seekable", raise_storage_error)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        descending_df = spark.range(20_000).orderBy("id", ascending=False)
        loader = store_for_tasks(descending_df, str(tmp_path / "a part"))
    part = LazyModelPart(loader, lambda table: table["id"].to_pylist())
    expected = [*range(20_000)][::-1]
    pickled_size_before_load = len(cloudpickle.dumps(part))
    assert part.value == expected
    assert (
        len(cloudpickle.dumps(part))
        == pickled_size_before_load
        < len(cloudpickle.dumps(expected))
    )
    assert spark.sparkContext.parallelize([0], 1).map(
        lambda _: part.value
    ).collect() == [expected]
