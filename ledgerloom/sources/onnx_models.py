"""Load a pretrained text classifier that was exported to ONNX.

Requires the optional packages ``onnxruntime`` and ``tokenizers`` on the executors.
"""

import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark import TaskContext
from pyspark.sql import SparkSession

MODEL_FILES = ["model.onnx", "tokenizer.json", "config.json"]
MAX_MODEL_BYTES = 2**30


def text_classifier_loader(
    spark: SparkSession,
    model_dir: str,
    labels: Sequence[str],
    max_tokens: int = 512,
    max_bytes: int = MAX_MODEL_BYTES,
) -> Callable[[], Callable[[Sequence[str]], np.ndarray]]:
    """Broadcast the model files and return a function that loads the model on an executor.

    ``model_dir`` must contain ``model.onnx``, whose first output is the logits, ``tokenizer.json``, and a
    ``config.json`` with ``id2label``. The loaded model maps texts to the probabilities of ``labels``. To avoid
    truncation, a text longer than ``max_tokens`` is scored as the length-weighted average of several windows.
    Raises ``ValueError`` if the total file size exceeds the broadcast limit ``max_bytes``.
    """
    files = spark.read.format("binaryFile").load(
        [f"{model_dir}/{name}" for name in MODEL_FILES]
    )
    n_bytes = files.selectExpr("sum(length)").first()[0]
    if n_bytes > max_bytes:
        raise ValueError(
            f"the model in {model_dir} takes {n_bytes} bytes; at most {max_bytes} are broadcast"
        )
    broadcast_files = spark.sparkContext.broadcast(
        dict(files.select("_metadata.file_name", "content").collect())
    )

    def load_model() -> Callable[[Sequence[str]], np.ndarray]:
        import onnxruntime
        from tokenizers import Tokenizer

        model_bytes, tokenizer_bytes, config_bytes = (
            bytes(broadcast_files.value[name]) for name in MODEL_FILES
        )
        label_to_id = {
            label.lower(): int(index)
            for index, label in json.loads(config_bytes)["id2label"].items()
        }
        label_ids = [label_to_id[label] for label in labels]
        tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        tokenizer.enable_truncation(max_tokens)
        tokenizer.enable_padding()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = TaskContext.get().cpus()
        session = onnxruntime.InferenceSession(model_bytes, options)

        def predict(texts: Sequence[str]) -> np.ndarray:
            windows_per_text = [
                [encoding, *encoding.overflowing]
                for encoding in tokenizer.encode_batch(list(texts))
            ]
            windows = [
                window for text_windows in windows_per_text for window in text_windows
            ]
            inputs = {
                "input_ids": np.array(
                    [window.ids for window in windows], dtype="int64"
                ),
                "attention_mask": np.array(
                    [window.attention_mask for window in windows], dtype="int64"
                ),
                "token_type_ids": np.array(
                    [window.type_ids for window in windows], dtype="int64"
                ),
            }
            logits = session.run(
                None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
            )[0]
            exp_logits = np.exp(
                logits - logits.max(axis=1, keepdims=True), dtype="float64"
            )
            lengths = inputs["attention_mask"].sum(axis=1, keepdims=True)
            offsets = np.cumsum([0, *map(len, windows_per_text[:-1])])
            weighted_sums = np.add.reduceat(
                exp_logits / exp_logits.sum(axis=1, keepdims=True) * lengths, offsets
            )
            return (weighted_sums / np.add.reduceat(lengths, offsets))[:, label_ids]

        return predict

    return load_model
