"""Adapters for running batch inference with user-supplied Python models on the executors."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Called once per task; returns a function that maps a list of texts to one prediction per text.
ModelLoader = Callable[[], Callable[[list[str]], Sequence]]


def make_batch_encoder(
    load_model: ModelLoader, batch_size: int = 256
) -> Callable[[Column], Column]:
    """Create an encoder from a model that returns an embedding for each text, or None for a text it fails on."""
    return _make_batch_udf(load_model, batch_size, "array<float>")


def make_batch_categorizer(
    load_model: ModelLoader, batch_size: int = 32
) -> Callable[[Column], Column]:
    """Create a categorizer from a language model that returns a text response for each prompt."""
    return _make_batch_udf(load_model, batch_size, "string")


def _make_batch_udf(
    load_model: ModelLoader, batch_size: int, return_type: str
) -> Callable[[Column], Column]:
    def predict_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for texts in batches:
            chunks = (
                texts.iloc[start : start + batch_size].tolist()
                for start in range(0, len(texts), batch_size)
            )
            yield pd.Series(
                [prediction for chunk in chunks for prediction in model(chunk)],
                dtype=object,
            )

    # Marked nondeterministic so that the optimizer never repeats an expensive call.
    return lambda text: F.pandas_udf(predict_batches, return_type).asNondeterministic()(
        text
    )
