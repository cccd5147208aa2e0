"""Exponential moving averages (EMAs) computed with window sums, entirely in the JVM.

An EMA is initialised to the series' first value and uses the smoothing factor ``2 / (span + 1)``. The recurrence
has a closed form: the residual (value minus EMA) is the sum of all past changes, each decayed by a constant
factor per row. Rescaling each change by the inverse decay at its position turns this into a running sum.

To prevent the scale factor from overflowing, the sum restarts in blocks, and each row adds the sums of all earlier
blocks in its series, decayed by their age. Series must have non-null values and one row per ``key`` and ``date``.
"""

from collections.abc import Callable
from math import ceil, log

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, row_number

from ledgerloom.operators.rolling import Steps, merge_steps

# The block size is at least the number of rows over which the scale grows by this factor, and under four times that.
BLOCK_SCALE = 1e30
MACD_COLUMNS = ["macd", "macd_signal", "macd_histogram"]


def exponential_mean(
    column: str, key: str, date: str, span: int, output_column: str
) -> Steps:
    """Build the steps that compute the EMA of ``column`` over each series' history."""
    return [
        *_ema_residual(column, key, date, span),
        {output_column: expr(f"`{column}` - `_{column}_trail_{span}`")},
    ]


def convergence_divergence(
    column: str, key: str, date: str, fast: int, slow: int, signal: int
) -> Steps:
    """Build the steps for MACD (fast EMA minus slow EMA), the signal line (its EMA) and their difference."""
    macd_columns = macd_from_ema_residuals(
        lambda span: f"`_{column}_trail_{span}`", fast, slow, signal
    )
    return [
        *merge_steps(
            *(_ema_residual(column, key, date, span) for span in (fast, slow, signal))
        ),
        macd_columns,
    ]


def macd_from_ema_residuals(
    residual: Callable[[int], str], fast: int, slow: int, signal: int
) -> dict[str, Column]:
    """Build the ``MACD_COLUMNS`` from ``residual``, which maps a span to SQL for the value minus its EMA."""
    if signal in (fast, slow):
        raise ValueError("the signal span must differ from the fast and the slow span")

    def smooth_residual(span: int) -> str:
        """Return SQL for a residual's signal EMA, a geometric series that sums to a scaled difference of residuals."""
        weight = (
            (1 - _decay_factor(signal))
            * _decay_factor(span)
            / (_decay_factor(span) - _decay_factor(signal))
        )
        return f"{weight}D * ({residual(span)} - {residual(signal)})"

    macd_line = f"{residual(slow)} - {residual(fast)}"
    signal_line = f"{smooth_residual(slow)} - {smooth_residual(fast)}"
    return dict(
        zip(
            MACD_COLUMNS,
            map(expr, [macd_line, signal_line, f"({macd_line}) - ({signal_line})"]),
        )
    )


def next_ema_residual(residual: str, change: str, span: int) -> str:
    """Return SQL for the EMA residual after one more ``change`` in the series."""
    return f"({residual} + {change}) * {_decay_factor(span)}D"


def _decay_factor(span: int) -> float:
    if span < 2:
        raise ValueError("a span must be at least 2")
    return 1 - 2 / (span + 1)


def _ema_residual(column: str, key: str, date: str, span: int) -> Steps:
    """Build the steps that compute the residual: the value minus its EMA."""
    decay = _decay_factor(span)
    # Round up to a power of four so that similar spans share a block size, and therefore one sort.
    block_size = 4 ** ceil(log(log(1 / BLOCK_SCALE, decay), 4))
    position = f"_{column}_position"
    previous = f"_{column}_before"
    running_sum = f"_{column}_own_{span}"
    row_in_block = f"((`{position}` - 1) % {block_size} + 1)"

    window = Window.partitionBy(key).orderBy(date)
    block_window = f"PARTITION BY `{key}`, `_{column}_block_{block_size}` ORDER BY `{date}` ROWS UNBOUNDED PRECEDING"
    preceding_window = f"PARTITION BY `{key}` ORDER BY `{date}` ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_sums = f"_{column}_block_sums_{span}"
    carryover = f"aggregate(`{block_sums}`, 0D, (carried, total) -> (carried + total) * {decay**block_size}D)"
    return [
        {
            position: row_number().over(window),
            previous: lag(column).over(window),
            f"_{column}_block_{block_size}": F.ceil(
                row_number().over(window) / block_size
            ),
        },
        {
            running_sum: expr(
                f"sum(coalesce(`{column}` - `{previous}`, 0) * pow({decay}D, 1 - {row_in_block})) OVER ({block_window})"
            )
        },
        {
            block_sums: expr(
                f"collect_list(if({row_in_block} = {block_size}, `{running_sum}`, NULL)) OVER ({preceding_window})"
            )
        },
        {
            f"_{column}_trail_{span}": expr(
                f"(`{running_sum}` + {carryover}) * pow({decay}D, {row_in_block})"
            )
        },
    ]
