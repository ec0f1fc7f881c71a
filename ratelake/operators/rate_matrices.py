"""Linear algebra on the rates of one source and day: arbitrage detection and least-squares rate fitting.

Spark groups the facts by source and day; the currency dimension bounds the group size. Each task then
stacks the days of an Arrow batch into one array and solves them in a vectorized pass.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.config import PIVOT_CURRENCY
from ratelake.operators.triangles import CYCLE_TOLERANCE
from ratelake.schemas import SOURCE_DAY_KEY
from ratelake.session import register_module_by_value

# Limits the days per batch, so that an array with three currency axes stays under 32 MB.
_MAX_CELLS = 4_000_000


@dataclass
class RateMatrixBatch:
    """Rate matrices for days with the same number of currencies. Currencies are sorted alphabetically."""

    keys: pa.RecordBatch
    codes: np.ndarray  # [day, currency]
    rates: np.ndarray  # [day, base, quote]; 0 where no rate is stored

    def rows(self, day_idx: np.ndarray, **columns: pa.Array) -> pa.RecordBatch:
        """Build a result batch from the keys of the given days, followed by `columns`."""
        keys = self.keys.take(day_idx)
        return pa.RecordBatch.from_arrays(
            [*keys.columns, *columns.values()], [*keys.schema.names, *columns]
        )


def find_arbitrage_cycles(daily_df: DataFrame) -> DataFrame:
    """Return the most profitable cycle of two to four stored rates for each source and day with an arbitrage."""
    cycles_df = _apply_daily_solver(
        daily_df, _find_best_cycles, "best_product double, stops array<string>"
    )
    return cycles_df.selectExpr(
        *SOURCE_DAY_KEY,
        "best_product",
        "array_join(array_append(stops, stops[0]), '>') AS route",
        "size(stops) AS legs",
    )


def fit_consistent_rates(daily_df: DataFrame) -> DataFrame:
    """Fit euro rates to all of a day's pairs by least squares on the log rates.

    Currencies with no path to the euro in that day's rate graph are omitted.
    """
    return _apply_daily_solver(
        daily_df, _fit_rates, "currency string, fitted_rate double, pair_rows int"
    )


def _apply_daily_solver(
    daily_df: DataFrame,
    solver: Callable[[RateMatrixBatch], pa.RecordBatch],
    fields: str,
) -> DataFrame:
    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(solver, _iter_matrix_batches(batch))

    register_module_by_value(__name__)
    return (
        daily_df.groupBy(*SOURCE_DAY_KEY)
        .agg(
            F.expr(
                "collect_list(struct(base_currency, quote_currency, double(exchange_rate) AS rate)) AS pairs"
            )
        )
        .selectExpr(
            "*",
            "sort_array(array_union(pairs.base_currency, pairs.quote_currency)) AS codes",
        )
        .mapInArrow(solve_batches, f"source_id bigint, rate_date date, {fields}")
    )


def _iter_matrix_batches(batch: pa.RecordBatch) -> Iterator[RateMatrixBatch]:
    sizes = batch["codes"].value_lengths().to_numpy()
    for size in np.unique(sizes).tolist():
        day_idx = np.flatnonzero(sizes == size)
        batch_size = max(1, _MAX_CELLS // size**3)
        for start in range(0, len(day_idx), batch_size):
            yield _to_matrix_batch(
                batch.take(day_idx[start : start + batch_size]), size
            )


def _to_matrix_batch(batch: pa.RecordBatch, size: int) -> RateMatrixBatch:
    codes = batch["codes"].flatten().dictionary_encode()
    code_ids = codes.indices.to_numpy().reshape(-1, size)
    pairs = batch["pairs"].flatten()
    day_idx = batch["pairs"].value_parent_indices().to_numpy()

    def get_indices(field: str) -> np.ndarray:
        pair_code_ids = pc.index_in(pairs.field(field), codes.dictionary).to_numpy()
        return (code_ids[day_idx] == pair_code_ids[:, None]).argmax(axis=1)

    rates = np.zeros((len(batch), size, size))
    rates[day_idx, get_indices("base_currency"), get_indices("quote_currency")] = (
        pairs.field("rate").to_numpy()
    )
    return RateMatrixBatch(
        batch.select(SOURCE_DAY_KEY),
        codes.dictionary.to_numpy(zero_copy_only=False)[code_ids],
        rates,
    )


def _find_best_cycles(days: RateMatrixBatch) -> pa.RecordBatch:
    """Find each day's best cycle with a meet-in-the-middle search over paths from A to C and back.

    Each path is direct or has one intermediate currency. The two paths must not share it, so the top two
    intermediates per direction suffice. This is O(k^3) for k currencies, versus O(k^4) to enumerate all cycles.
    """
    num_days, size, _ = days.rates.shape
    cross_rates = np.einsum("dab,dbc->dacb", days.rates, days.rates)
    best_vias = np.argsort(-cross_rates, axis=3)[..., :2]
    # Along the last axis: the direct path (intermediate index -1), then the two best two-leg paths.
    path_rates = np.concatenate(
        [days.rates[..., None], np.take_along_axis(cross_rates, best_vias, axis=3)],
        axis=3,
    )
    vias = np.concatenate([np.full((num_days, size, size, 1), -1), best_vias], axis=3)

    via_out = vias[..., :, None]
    via_back = vias.swapaxes(1, 2)[..., None, :]
    is_valid = ((via_out != via_back) | (via_out < 0)) & ~np.eye(size, dtype=bool)[
        :, :, None, None
    ]
    products = (
        path_rates[..., :, None] * path_rates.swapaxes(1, 2)[..., None, :] * is_valid
    ).reshape(num_days, -1)

    day_idx = np.flatnonzero(products.max(axis=1) > 1 + CYCLE_TOLERANCE)
    best_idx = products[day_idx].argmax(axis=1)
    start, mid, path_out, path_back = np.unravel_index(best_idx, (size, size, 3, 3))
    cycles = np.stack(
        [
            start,
            vias[day_idx, start, mid, path_out],
            mid,
            vias[day_idx, mid, start, path_back],
        ],
        axis=1,
    )
    routes = [
        _canonicalize_cycle(codes, cycle[cycle >= 0])
        for codes, cycle in zip(days.codes[day_idx], cycles)
    ]
    return days.rows(
        day_idx,
        best_product=pa.array(products[day_idx, best_idx]),
        stops=pa.array(routes, pa.list_(pa.string())),
    )


def _canonicalize_cycle(codes: np.ndarray, cycle: np.ndarray) -> np.ndarray:
    return codes[np.roll(cycle, -cycle.argmin())]


def _fit_rates(days: RateMatrixBatch) -> pa.RecordBatch:
    """Solve the normal equations, whose matrix is the Laplacian of the day's rate graph."""
    size = days.codes.shape[1]
    has_rate = days.rates > 0
    adjacency = has_rate.astype(np.int32) + has_rate.swapaxes(1, 2)
    degrees = adjacency.sum(axis=2, dtype=np.int32)

    is_pivot = days.codes == PIVOT_CURRENCY
    is_connected = is_pivot
    for _ in range(size - 1):
        is_connected = is_connected | (adjacency * is_connected[:, None, :]).any(axis=2)
    is_free = is_connected & ~is_pivot

    # Identity rows fix the log rates of the pivot and of disconnected currencies at 0.
    identity = np.eye(size)
    laplacian = np.where(
        is_free[:, :, None], identity * degrees[:, :, None] - adjacency, identity
    )
    log_rates = np.log(np.where(has_rate, days.rates, 1.0))
    rhs = (log_rates.sum(axis=1) - log_rates.sum(axis=2)) * is_free
    fitted_log_rates = np.linalg.solve(laplacian, rhs[..., None])[..., 0]
    return days.rows(
        np.nonzero(is_free)[0],
        currency=pa.array(days.codes[is_free], pa.string()),
        fitted_rate=pa.array(np.exp(fitted_log_rates[is_free])),
        pair_rows=pa.array(degrees[is_free]),
    )
