"""Test that models produce identical results after a save/load round trip."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from shopstrata.llm.language import LanguageModel
from shopstrata.llm.likelihood import TextModel
from shopstrata.llm.neighbours import NeighbourIndex
from shopstrata.llm.saving import load_arrays, save_arrays
from shopstrata.llm.toxicity import ToxicityModel
from shopstrata.llm.whitening import Whitening
from tests.llm.samples import generate_text
from tests.support import make_df, collect_sorted_rows

MODELS = {
    "toxicity": (lambda df: ToxicityModel.fit(df, df), ToxicityModel.score),
    "language": (LanguageModel.fit, LanguageModel.predict),
    "no language": (lambda df: LanguageModel.fit(df.limit(0)), LanguageModel.predict),
    "likelihood": (
        lambda df: TextModel.fit(df, mixes=1, bits=8, slot_bits=8),
        TextModel.score,
    ),
    "neighbours": (
        lambda df: NeighbourIndex.build(df, shard_rows=8, degree=4),
        NeighbourIndex.search,
    ),
    "whitening": (Whitening.fit, Whitening.transform),
}


@pytest.mark.parametrize("kind", MODELS)
def test_model_output_is_unchanged_after_save_and_load(spark, tmp_path, kind):
    schema = "doc_id long, vec_id long, text string, toxic int, lang string, embedding array<float>"
    data = [
        (
            key,
            key,
            generate_text(key, 20, 50) + key % 2 * " odd",
            key % 2,
            "ab"[key % 2],
            [key, 7],
        )
        for key in range(20)
    ]
    data, (train, apply), model_dir = (
        make_df(spark, schema, data),
        MODELS[kind],
        str(tmp_path / "model"),
    )
    (trained_model := train(data)).save(spark, model_dir)

    expected, actual = (
        collect_sorted_rows(apply(model, data))
        for model in (trained_model, type(trained_model).load(spark, model_dir))
    )
    assert len(expected) >= 20 and actual == expected


def test_saved_arrays_preserve_dtype_and_shape_and_cannot_be_overwritten(
    spark, tmp_path
):
    arrays = {
        "large": np.arange(600_000, dtype=np.float32).reshape(3, -1),
        "none": np.empty((0, 8), np.int16),
    }
    save_arrays(spark, arrays_dir := str(tmp_path / "arrays"), **arrays)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_arrays(spark, arrays_dir, other=[1])

    loaded = load_arrays(spark, arrays_dir)
    assert loaded.keys() == arrays.keys()
    for name, values in arrays.items():
        np.testing.assert_array_equal(loaded[name], values, strict=True)
