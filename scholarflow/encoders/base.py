"""Text encoders: turn a text column into fixed-length float vectors.

An encoder has a name, a vector length `dim`, and a batch function from an
array of texts to an (n, dim) float32 matrix. It runs as an Arrow-batched
pandas UDF through `predict_batch_udf`, which loads the model once per
Python worker and feeds it batches; the same UDF can be registered as a SQL
function, so a query can encode its own question. Vectors are stored with
the encoder's name and length, and search refuses vectors made by another
encoder.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BatchFn = Callable[[np.ndarray], np.ndarray]

ENCODER_PROPERTY = "scholarflow.encoder"
DIM_PROPERTY = "scholarflow.dim"


class TextEncoder:
    """A named text encoder built from a factory of batch functions.

    `make_batch_fn` is called once per Python worker (not per row or batch),
    so a model is loaded once and reused.
    """

    def __init__(self, name: str, dim: int, make_batch_fn: Callable[[], BatchFn], batch_size: int = 256):
        self.name = name
        self.dim = int(dim)
        self.make_batch_fn = make_batch_fn
        self.batch_size = batch_size

    def properties(self) -> dict[str, str]:
        return {ENCODER_PROPERTY: self.name, DIM_PROPERTY: str(self.dim)}

    def udf(self):
        """A pandas UDF: string -> array<float> of length `dim` (null in, null out)."""
        from pyspark.ml.functions import predict_batch_udf

        make, dim = self.make_batch_fn, self.dim

        def make_predict():
            fn = make()

            def predict(texts: np.ndarray) -> np.ndarray:
                out = np.asarray(fn(texts), dtype=np.float32)
                return out.reshape(len(texts), dim)

            return predict

        return predict_batch_udf(
            make_predict,
            return_type=T.ArrayType(T.FloatType()),
            batch_size=self.batch_size,
            input_tensor_shapes=None,
        )

    def encode(self, text) -> Column:
        """Vectors of a text column, checked to have length `dim`."""
        col = F.col(text) if isinstance(text, str) else text
        # Python functions run for every row, whatever the condition says.
        vec = F.when(col.isNotNull(), self.udf()(F.coalesce(col, F.lit(""))))
        return checked_length(vec, self.dim, self.name)

    def register(self, spark: SparkSession, sql_name: str) -> None:
        """Make the encoder callable from SQL as `sql_name(text)`."""
        spark.udf.register(sql_name, self.udf())


def checked_length(vec: Column, dim: int, name: str = "encoder") -> Column:
    """The vector, failing the query when its length is not `dim`."""
    return F.when(
        vec.isNotNull() & (F.size(vec) != dim),
        F.raise_error(F.lit(f"{name}: vector length differs from {dim}")),
    ).otherwise(vec)


def check_compatible(properties: dict[str, str], encoder: TextEncoder) -> None:
    """Refuse to compare vectors made by a different encoder or of another length."""
    stored_name = properties.get(ENCODER_PROPERTY)
    stored_dim = properties.get(DIM_PROPERTY)
    if stored_name is None or stored_dim is None:
        raise ValueError("the vectors don't say which encoder made them")
    if stored_name != encoder.name:
        raise ValueError(f"vectors were made by {stored_name!r}, not {encoder.name!r}")
    if int(stored_dim) != encoder.dim:
        raise ValueError(f"vectors have length {stored_dim}, the encoder gives {encoder.dim}")
