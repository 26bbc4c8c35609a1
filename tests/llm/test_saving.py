"""Tests for saving and loading models and indexes. All texts, hosts and vectors are synthetic."""

import pytest

from quotelake.llm import impact_search, language, permutation_index, saving, url_filter
from tests.llm.support import documents, table
from tests.support import rows


@pytest.fixture
def reloaded(spark, tmp_path):
    def save_and_load(artifact):
        saving.save(spark, artifact, str(tmp_path / "saved"))
        return saving.load(spark, type(artifact), str(tmp_path / "saved"))

    return save_and_load


@pytest.mark.parametrize(
    ("build", "search"),
    [
        (impact_search.build_impact_index, impact_search.search_impact_index),
        (
            permutation_index.build_permutation_index,
            permutation_index.search_permutation_index,
        ),
    ],
    ids=["impact", "permutation"],
)
def test_loaded_index_reads_saved_files_and_returns_same_results(
    reloaded, tmp_path, build, search
):
    vectors = table(
        "vec_id long, embedding array<double>",
        ((n, [n % 7 / 10, 1 - n / 9]) for n in range(40)),
    )
    index = build(vectors)
    loaded = reloaded(index)
    assert all(str(tmp_path) in file for file in loaded.shards.inputFiles())
    assert rows(search(loaded, vectors)) == rows(search(index, vectors)) != []


def test_loaded_language_model_returns_same_code_lengths(reloaded):
    docs = documents(
        [(1, "the other thing", "en"), (2, "ein schöner Tag", "de"), (3, "the Tag")]
    )
    model = language.fit_languages(docs)
    before, after = (
        rows(language.identify_languages(docs, m)) for m in (model, reloaded(model))
    )
    assert before == after


def test_loaded_url_model_preserves_counts_and_calibration(reloaded):
    sites = {"news": "allow", "win": "block"}
    examples = [
        (f"http://{site}.example/{n}", verdict)
        for site, verdict in sites.items()
        for n in range(30)
    ]
    model = url_filter.fit_url_model(table("url string, verdict string", examples))
    loaded = reloaded(model)
    assert (loaded.order, loaded.threshold, loaded.slope) == (
        model.order,
        model.threshold,
        model.slope,
    )
    assert (rows(loaded.grams), rows(loaded.contexts)) == (
        rows(model.grams),
        rows(model.contexts),
    )


def test_raises_on_missing_model_overwrite_and_type_mismatch(spark, tmp_path):
    model = language.LanguageModel({}, 4)
    with pytest.raises(FileNotFoundError):
        saving.load(spark, language.LanguageModel, str(tmp_path))
    saving.save(spark, model, str(tmp_path))
    with pytest.raises(FileExistsError):
        saving.save(spark, model, str(tmp_path))
    with pytest.raises(TypeError):
        saving.load(spark, url_filter.UrlModel, str(tmp_path))
    assert saving.load(spark, language.LanguageModel, str(tmp_path)) == model
