"""Apply and invert the fill-in-the-middle (FIM) training transformation (Bavarian et al., 2022).

A batch of texts is a single byte array in which each text is split into three segments. All bytes in a segment shift
by the same offset, so the cumulative sum of a difference array with one entry per split gives each byte's output
index, and a single scatter builds all outputs. The inverse locates the sentinels, derives the same indices and gathers.
"""

from dataclasses import dataclass
from functools import partial
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, conv, lit, sha2, substring, when

from ledgerloom.llm.expressions import unique_column_name
from ledgerloom.llm.tasks import arrow_schema, make_arrow_udf
from ledgerloom.llm.words import (
    binary_array,
    byte_lookup_table,
    sizes_to_offsets,
    utf8_buffers,
)

# Sentinel tokens that precede the prefix, middle and suffix.
SENTINELS = (b"<P>", b"<M>", b"<S>")
SENTINEL_BYTES = 3
# Output positions of the prefix, middle and suffix in each form.
SEGMENT_POSITIONS = {"plain": (0, 1, 2), "psm": (0, 2, 1), "spm": (1, 2, 0)}
PLAIN = 0

EXAMPLE_SCHEMA = (
    "text string, form string, n_units long, prefix_chars long, middle_chars long"
)

_FORMS = pa.array(list(SEGMENT_POSITIONS))
_TURNS = np.array(list(SEGMENT_POSITIONS.values()))
_IS_LETTER = byte_lookup_table(ascii_letters.encode())


@dataclass(frozen=True)
class FimSettings:
    """FIM sampling rates: ``percent`` of documents are transformed, and ``suffix_first_percent`` of those use SPM."""

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20


def _find_sentinels(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the occurrence count and the batch offset of one occurrence, indexed by text and sentinel."""
    counts, positions = np.zeros((2, len(offsets) - 1, len(SENTINELS)), np.int64)
    for segment, sentinel in enumerate(SENTINELS):
        matches = np.flatnonzero(data[: 1 - SENTINEL_BYTES] == sentinel[0])
        matches = matches[
            (data[matches + 1] == sentinel[1]) & (data[matches + 2] == sentinel[2])
        ]
        text_indices = offsets.searchsorted(matches, "right") - 1
        in_bounds = matches + SENTINEL_BYTES <= offsets[text_indices + 1]
        counts[:, segment] = np.bincount(text_indices[in_bounds], minlength=len(counts))
        positions[text_indices[in_bounds], segment] = matches[in_bounds]
    return counts, positions


def _unit_starts(
    data: np.ndarray, offsets: np.ndarray, is_continuation: np.ndarray
) -> np.ndarray:
    """Return unit start offsets plus the final end offset. A unit is a run of ASCII letters or any other character."""
    is_letter = _IS_LETTER[data]
    is_start = np.append(~is_continuation, True)
    is_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_start[offsets] = True
    return np.flatnonzero(is_start)


def scatter_indices(sizes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each byte's destination index when consecutive segments of ``sizes`` move to the offsets ``targets``."""
    offsets = sizes_to_offsets(sizes)
    deltas = np.ones(offsets[-1] + 1, np.int64)
    np.add.at(deltas, offsets[:-1], np.diff(targets - offsets[:-1], prepend=1))
    return np.cumsum(deltas, out=deltas)[:-1]


def _build_fim_texts(
    data: np.ndarray, sizes: np.ndarray, forms: np.ndarray
) -> pa.Array:
    """Reorder segments and insert sentinels, given each text's prefix, middle and suffix ``sizes``."""
    is_fim, positions = forms != PLAIN, _TURNS[forms]
    sentinel_bytes = SENTINEL_BYTES * is_fim[:, None]
    offsets = sizes_to_offsets(
        np.take_along_axis(
            sizes + sentinel_bytes, positions.argsort(axis=1), axis=1
        ).ravel()
    )
    targets = (
        np.take_along_axis(offsets[:-1].reshape(-1, 3), positions, axis=1)
        + sentinel_bytes
    )
    output = np.empty(offsets[-1], np.uint8)
    output[scatter_indices(sizes.ravel(), targets.ravel())] = data
    output[targets[is_fim, :, None] + np.arange(-SENTINEL_BYTES, 0)] = [
        list(sentinel) for sentinel in SENTINELS
    ]
    return binary_array(output, offsets[::3]).view(pa.string())


def _apply_fim_batch(
    schema: pa.Schema, texts: pa.Array, drawn_forms: pa.Array, *draws: pa.Array
) -> pa.StructArray:
    data, offsets = utf8_buffers(texts)
    is_continuation = data & 0xC0 == 0x80
    unit_offsets = _unit_starts(data, offsets, is_continuation)
    first_units = unit_offsets.searchsorted(offsets)
    n_units = np.diff(first_units)
    splits = np.sort(
        np.column_stack(
            [draw.fill_null(0).to_numpy() % (n_units + 1) for draw in draws]
        ),
        axis=1,
    )
    bounds = np.column_stack(
        (offsets[:-1], unit_offsets[first_units[:-1, None] + splits], offsets[1:])
    )

    skip_fim = (n_units == 0) | _find_sentinels(data, offsets)[0].any(axis=1)
    forms = np.where(skip_fim, PLAIN, pc.index_in(drawn_forms, _FORMS).to_numpy())
    char_counts = np.diff(
        bounds - np.flatnonzero(is_continuation).searchsorted(bounds), axis=1
    )
    lengths = [
        pa.array(char_counts[:, segment], mask=forms == PLAIN) for segment in (0, 1)
    ]
    columns = [
        _build_fim_texts(data, np.diff(bounds, axis=1), forms),
        _FORMS.take(forms),
        n_units,
        *lengths,
    ]
    return pa.record_batch(columns, schema=schema).to_struct_array()


def _invert_fim_batch(outputs: pa.Array, named_forms: pa.Array) -> pa.Array:
    data, offsets = utf8_buffers(outputs)
    forms = pc.index_in(named_forms, _FORMS).fill_null(-1).to_numpy()
    counts, sentinel_offsets = _find_sentinels(data, offsets)
    positions = _TURNS[forms]
    bounds = np.column_stack(
        (
            np.take_along_axis(sentinel_offsets, positions.argsort(axis=1), axis=1),
            offsets[1:],
        )
    )
    sizes = (
        np.take_along_axis(np.diff(bounds, axis=1), positions, axis=1) - SENTINEL_BYTES
    )
    starts = sentinel_offsets + SENTINEL_BYTES

    is_plain = (forms == PLAIN) & outputs.is_valid().to_numpy(zero_copy_only=False)
    is_fim = (
        (forms > PLAIN)
        & (counts == 1).all(axis=1)
        & (bounds[:, 0] == offsets[:-1])
        & (sizes >= 0).all(axis=1)
    )
    sizes[~is_fim] = 0
    sizes[is_plain, 0], starts[is_plain, 0] = (
        np.diff(offsets)[is_plain],
        offsets[:-1][is_plain],
    )
    texts = binary_array(
        data[scatter_indices(sizes.ravel(), starts.ravel())],
        sizes_to_offsets(sizes.sum(axis=1)),
    )
    return pc.if_else(is_plain | is_fim, texts.view(pa.string()), None)


def with_fill_in_middle(
    docs: DataFrame, settings: FimSettings = FimSettings(), name: str = "example"
) -> DataFrame:
    """Add the struct ``name``: the training ``text``, its ``form``, ``n_units``, ``prefix_chars``, ``middle_chars``.

    Each text is split at two unit boundaries, where a unit is a run of ASCII letters or any other single character.
    The ``psm`` form is ``<P>prefix<S>suffix<M>middle``, and ``spm`` is ``<S>suffix<P>prefix<M>middle``. The split
    points and form are derived from the SHA-256 of ``seed:doc_id``, so results are deterministic across duplicate
    rows and task retries. No shuffle is required.

    A text that is empty, contains a sentinel or has a null id stays ``plain``, with null lengths. Null text is treated
    as empty. Equal split points produce an empty middle. All rows and columns are preserved, except that an existing
    ``name`` column is replaced. Empty input produces empty output. Each text is processed whole, however long, and
    needs about twenty times its size in task memory.
    """
    digest = sha2(concat(lit(f"{settings.seed}:"), col("doc_id").cast("string")), 256)
    *draws, fim_draw, spm_draw = (
        conv(substring(digest, pos, 8), 16, 10).cast("long") for pos in (1, 9, 17, 25)
    )
    order = when(spm_draw % 100 < settings.suffix_first_percent, "spm").otherwise("psm")
    form = when(fim_draw % 100 < settings.percent, order).otherwise("plain")
    fim_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_apply_fim_batch, arrow_schema(EXAMPLE_SCHEMA)),
        EXAMPLE_SCHEMA,
    )
    return docs.withColumn(name, fim_udf("text", form, *draws))


def restore_text(spark: SparkSession, text: Column | str, form: Column | str) -> Column:
    """Restore the original document from a training ``text``, or return null if it does not match ``form``."""
    return make_arrow_udf(spark, _invert_fim_batch, "string")(text, form)


def to_examples(docs: DataFrame, settings: FimSettings = FimSettings()) -> DataFrame:
    """Replace ``text`` with the training example from ``with_fill_in_middle`` and add ``fim_form``.

    An existing ``fim_form`` is replaced. All other columns are unchanged, so they still describe the original document.
    """
    name = unique_column_name(docs, "example")
    examples = with_fill_in_middle(docs, settings, name)
    return examples.withColumns(
        {"text": col(name).text, "fim_form": col(name).form}
    ).drop(name)


def to_documents(examples: DataFrame) -> DataFrame:
    """Invert ``to_examples``. Originally null texts are restored as empty, and malformed examples become null."""
    return examples.withColumn(
        "text", restore_text(examples.sparkSession, "text", "fim_form")
    ).drop("fim_form")
