"""A minimal ONNX text classifier used as a test double for a user's pretrained model.

The model is synthetic: each token has three logits, which are summed to get the logits of a text. The
library loads it exactly like an exported transformer, using onnxruntime and tokenizers. The onnx package
is not installed, so the graph's few protobuf messages are encoded manually.
"""

import json

import numpy as np
from pyspark.sql import SparkSession

from ledgerloom.sources.files import HadoopFolder

FLOAT, INT64 = 1, 7


def token_logits(valence: float) -> list[float]:
    """Return the neutral, positive and negative logits, deliberately not in the library's label order."""
    return [0.002, 0.05 * valence, -0.05 * valence]


def write_model(spark: SparkSession, path: str, valences: dict[str, float]) -> None:
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    vocab = ["[PAD]", "[UNK]", *sorted(valences)]
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: index for index, word in enumerate(vocab)}, unk_token="[UNK]"
        )
    )
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    logits = np.array(
        [[0, 0, 0], *(token_logits(valences.get(word, 0)) for word in vocab[1:])],
        dtype="<f4",
    )

    folder = HadoopFolder(spark, path)
    folder.add("tokenizer.json", tokenizer.to_str().encode())
    folder.add(
        "config.json",
        json.dumps({"id2label": {0: "Neutral", 1: "Positive", 2: "Negative"}}).encode(),
    )
    folder.add("model.onnx", _build_sum_graph(logits))


def _build_sum_graph(logits: np.ndarray) -> bytes:
    def encode_tensor(name: str, data_type: int, values: np.ndarray) -> bytes:
        return _encode_message(
            *((1, size) for size in values.shape),
            (2, data_type),
            (8, name),
            (9, values.tobytes())
        )

    def encode_value_info(name: str, data_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, data_type)))))
        )

    keepdims = _encode_message((1, "keepdims"), (3, 0), (20, 2))
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "table"), (1, "input_ids"), (2, "per_token"), (4, "Gather")
            ),
        ),
        (
            1,
            _encode_message(
                (1, "per_token"),
                (1, "axes"),
                (2, "logits"),
                (4, "ReduceSum"),
                (5, keepdims),
            ),
        ),
        (2, "tone"),
        (5, encode_tensor("table", FLOAT, logits)),
        (5, encode_tensor("axes", INT64, np.array([1], dtype="<i8"))),
        (11, encode_value_info("input_ids", INT64)),
        (12, encode_value_info("logits", FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
