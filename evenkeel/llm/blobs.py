"""Serialize NumPy arrays as binary values, which Spark transfers without per-element processing."""

import io

import numpy as np
import pyarrow as pa


def to_blob(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def from_blob(value: pa.BinaryScalar) -> np.ndarray:
    return np.load(io.BytesIO(value.as_py()))
